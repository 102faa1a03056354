"""Licences named or quoted in documents, recognised by their sentences.

A document is normalised to lower-case words, without line ends and comment marks, so a
licence is found however its lines are wrapped. Known licence sentences are looked up in it
and mapped to identifiers. Rules then look for ordered sequences of these identifiers,
longest first: one declaration can be enough, while a licence text must have its sentences
in order, with other text in between allowed.

Defined results: a null or empty text has no licences. A licence found several times is
listed once, in the order of the rules. Repeated rows get the same result.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import let, read_table

# Only texts with one of these words can hold a licence sentence.
CUE = (r"(?i)licen[sc]e|copyright|permission|warrant|redistribut|public\W+domain|spdx|neither\W+the\W+name|"
       r"\b(?:[al]?gpl|mpl|epl|eclipse|bsd|cc0?\b|apache|creative\W+commons|mozilla)|\b(?:under|the|of)\W+(?:mit|expat|x11)\b")
END = "\u2029"  # stands between sentences of a normalised text
SENTENCE_END = r"[.!?](?=\s)|\n[^\p{L}\p{N}\n]*(?=\n)"
SPDX_TERM = r"\(*[A-Za-z0-9.+-]+\)*"
SPDX_LINE = rf"(?i)(spdx-license-identifier:[\x20\t]*{SPDX_TERM}(?:[\x20\t]+(?:or|and|with)[\x20\t]+{SPDX_TERM})*)"

# Known sentences: identifier, and a pattern over normalised words.
SUBJECT = r"(?:(?:this|the) (?:work|software|program|file|code|document|project|content|text|page)|" \
          r"(?:all )?(?:content|code|text)|it)"
GRANT = r"(?<!not )(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
TAG = r"(?<!not )licen[cs]e (?:is )?"  # as in "License: MIT", which ends after the name
TAG_END = rf"(?= {END}|$)"
APACHE = r"apache (?:(?:software )?license )?(?:version |v)?2(?: 0)?(?: the license)?"
MIT = r"(?:mit|expat|x11)(?: license)?"
# The notices of the GNU family end alike; what stands before the version tells them apart.
NOTICE = r"general public license (?:as published by the free software foundation )?either version {} of the license" \
         r"(?: or at your option any later version)?"
SENTENCES = {
    "apache-or-mit-declared": GRANT + rf"(?:either (?:of )?(?:the )?)?{APACHE} or (?:the )?{MIT}",
    "mit-or-apache-declared": GRANT + rf"(?:either (?:of )?(?:the )?)?{MIT} or (?:the )?{APACHE}",
    "lgpl-3.0-notice": "gnu lesser " + NOTICE.format("3"),
    "lgpl-2.1-notice": "gnu lesser " + NOTICE.format("2 1"),
    "agpl-3.0-notice": "gnu affero " + NOTICE.format("3"),
    "epl-2.0-declared": rf"(?:{GRANT}|{TAG})(?:the )?(?:eclipse public license|epl) ?(?:version |v|v )?2 0",
    "epl-1.0-declared": rf"(?:{GRANT}|{TAG})(?:the )?(?:eclipse public license|epl) ?(?:version |v|v )?1 0",
    "apache-2.0-declared": rf"{GRANT}{APACHE}|{TAG}{APACHE}{TAG_END}|apache 2(?: 0)? licensed",
    "mit-declared": rf"{GRANT}{MIT}|{TAG}{MIT}{TAG_END}|(?:mit|expat|x11) licensed",
    "gpl-3.0-declared": GRANT + r"(?:gnu )?(?:general public license|gpl) ?(?:version |v)?3(?: 0)?(?: or later| only)?",
    "gpl-2.0-declared": GRANT + r"(?:gnu )?(?:general public license|gpl) ?(?:version |v)?2(?: 0)?(?: or later| only)?",
    "lgpl-3.0-declared": GRANT + r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v)?3(?: 0)?(?: or later)?",
    "lgpl-2.1-declared": GRANT + r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v)?2 1(?: or later)?",
    "agpl-3.0-declared": GRANT + r"(?:gnu )?(?:affero general public license|agpl) ?(?:version |v)?3(?: 0)?(?: or later)?",
    "mpl-2.0-declared": GRANT + r"(?:mozilla public license|mpl) ?(?:version |v|v )?2 0",
    "bsd-3-clause-declared": GRANT + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
    "bsd-2-clause-declared": GRANT + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
    "cc-by-nc-sa-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc-by-nc-nd-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc-by-nc-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by nc|attribution noncommercial)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc-by-sa-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by sa|attribution sharealike)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc-by-nd-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by nd|attribution noderivatives)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc-by-declared": GRANT + r"(?:a )?(?:cc|creative commons) (?:by|attribution)(?: [1-4] 0)?(?: international)?(?: license)?",
    "cc0-declared": rf"(?<!not )(?:(?:released|dedicated|placed|licensed|distributed|available|published|provided)|{SUBJECT} is) "
                    r"(?:under|to|in|into) (?:the )?(?:(?:cc0|creative commons zero)(?: 1 0)?|public domain)",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice (?:[^\u2029]* )?shall be included in all copies",
    "mit-warranty": r"the software is provided as is without warranty of any kind",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "isc-warranty": r"the software is provided as is and the author disclaims all warranties",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"(?:1 )?redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"(?:2 )?redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"(?:3 )?neither the name of [^\u2029]* may be used to endorse or promote products derived from this software",
    "apache-use": r"you may not use this file except in compliance with the license",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "gpl-version-3": r"either version 3 of the license or at your option any later version",
    "gpl-version-2": r"either version 2 of the license or at your option any later version",
}
# Rules: licence, and the sentence identifiers it needs in this order. A licence that a
# longer rule has found is not also reported by a rule that is part of it.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-declared",)),
    ("ISC", ("isc-grant", "isc-warranty")),
    *((name, (f"{pair}-declared",)) for pair in ("apache-or-mit", "mit-or-apache") for name in ("Apache-2.0", "MIT")),
    ("LGPL-3.0", ("lgpl-3.0-notice",)),
    ("LGPL-2.1", ("lgpl-2.1-notice",)),
    ("AGPL-3.0", ("agpl-3.0-notice",)),
    ("EPL-2.0", ("epl-2.0-declared",)),
    ("EPL-1.0", ("epl-1.0-declared",)),
    ("Apache-2.0", ("apache-2.0-declared", "apache-use")),
    ("Apache-2.0", ("apache-2.0-declared",)),
    ("GPL-3.0", ("gpl-free", "gpl-version-3")),
    ("GPL-3.0", ("gpl-version-3",)),
    ("GPL-3.0", ("gpl-3.0-declared",)),
    ("GPL-2.0", ("gpl-version-2",)),
    ("GPL-2.0", ("gpl-2.0-declared",)),
    ("LGPL-3.0", ("lgpl-3.0-declared",)),
    ("LGPL-2.1", ("lgpl-2.1-declared",)),
    ("AGPL-3.0", ("agpl-3.0-declared",)),
    ("MPL-2.0", ("mpl-2.0-declared",)),
    ("BSD-3-Clause", ("bsd-3-clause-declared",)),
    ("BSD-2-Clause", ("bsd-2-clause-declared",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa-declared",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd-declared",)),
    ("CC-BY-NC", ("cc-by-nc-declared",)),
    ("CC-BY-SA", ("cc-by-sa-declared",)),
    ("CC-BY-ND", ("cc-by-nd-declared",)),
    ("CC-BY", ("cc-by-declared",)),
    ("CC0-1.0", ("cc0-declared",)),
]
# Identifiers after "SPDX-License-Identifier:", also several joined by "or" and "and".
SPDX = {name: name.lower().replace("-", " ").replace(".", " ") + (
    r"(?: [1-4] [05])?" if name.startswith("CC-") else r"(?: only| or later)?" if "GPL" in name else "")
    for name in dict.fromkeys(name for name, _ in RULES)}
SENTENCES |= {f"{name.lower()}-spdx": words for name, words in SPDX.items()}
RULES += [(name, (f"{name.lower()}-spdx",)) for name in SPDX]
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"}


def _any_sentence() -> str:
    """Pattern of all known sentences. An SPDX identifier counts only after its tag."""
    before = r"(?<=spdx license identifier (?:[a-z0-9 ]{0,200} (?:or|and) )?"
    tagged = [rf"{words}(?= (?:or|and|with|{END})(?![^ ])){before}{words})" for words in SPDX.values()]
    plain = [words for name, words in SENTENCES.items() if not name.endswith("-spdx")]
    return rf"(?<![^ ])(?:{'|'.join(plain + tagged)})(?![^ ])"


def normalised(text: Column) -> Column:
    """Lower-case words of text, one space apart, with END between sentences."""
    tagged = F.regexp_replace(F.regexp_replace(text, SPDX_LINE, f"$1 {END} "), r"(?im)^\s*(?:dnl|rem)\s", " ")
    ended = F.regexp_replace(F.lower(tagged), SENTENCE_END, f" {END} ")
    return F.trim(F.regexp_replace(ended, rf"[^\p{{L}}\p{{N}}{END}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of text, in order."""
    def known(sentence: Column) -> Column:
        return reduce(lambda rest, item: F.when(sentence.rlike(f"^(?:{item[1]})$"), item[0]).otherwise(rest),
                      reversed(SENTENCES.items()), F.lit(None).cast("string"))

    likely = F.when(text.rlike(CUE), text).otherwise("")
    return F.transform(F.regexp_extract_all(normalised(likely), F.lit(_any_sentence()), F.lit(0)), known)


def licences(ids: Column) -> Column:
    """Licences whose rules match the sequence of sentence identifiers."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))

    def match(joined: Column) -> Column:
        found = F.array(*[F.when(joined.rlike(".*".join(re.escape(f" {i} ") for i in needed)), name)
                          for name, needed in RULES])
        return F.array_distinct(F.filter(found, lambda n: n.isNotNull()))

    def outermost(names: Column) -> Column:
        for part, whole in CONTAINED.items():
            names = F.when(F.array_contains(names, whole), F.array_remove(names, part)).otherwise(names)
        return names

    return F.when(F.size(ids) == 0, F.array().cast("array<string>")).otherwise(
        let(let(line, match), outermost))


def find_licences(df: DataFrame) -> DataFrame:
    """doc_id, sentences (identifiers in order) and licences of df's doc_id and text."""
    found = df.select(df["doc_id"], F.coalesce(sentence_ids(df["text"]), F.array().cast("array<string>"))
                      .alias("sentences"))
    return found.select("doc_id", "sentences", licences(F.col("sentences")).alias("licences"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence sentences of every stored document."""
    return find_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("sentences").cast("long").alias("n_sentences"),
        F.array_join("licences", ",").alias("licences"), F.array_join("sentences", ",").alias("sentences"))
