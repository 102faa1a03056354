import textwrap

from tickwatch.llm.licence_scan import find_licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in the Software without restriction:

The above copyright notice and this permission notice shall be included in all copies of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""
NAMES = "\n3. Neither the name of the author may be used to endorse or promote products derived from this software."


def test_rules_match_ordered_sentences(make_docs):
    texts = {
        "Some text. Licensed under the Apache License, Version 2.0. More.": ["Apache-2.0"],
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        MIT: ["MIT"],
        "\n\n".join(reversed(MIT.replace("\n\n", "|").split("|"))): [],  # the sentences in another order
        BSD: ["BSD-2-Clause"],
        BSD + NAMES: ["BSD-3-Clause"],
        "A driving license is needed. The licensed premises are open.": [],
        "": [],
    }
    docs = make_docs([*enumerate(texts), (99, None)])
    found = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert found == {**dict(enumerate(texts.values())), 99: []}
    assert find_licences(docs.limit(0)).count() == 0


def test_short_names_and_spdx_tags_are_recognised(make_docs):
    texts = {
        "This work is available under CC BY 4.0.": ["CC-BY"],
        "Distributed under the GPL v3.": ["GPL-3.0"],
        "Released under CC0 1.0.": ["CC0-1.0"],
        "Released under Apache 2.0, published under MIT": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) */": ["GPL-2.0", "BSD-3-Clause"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"],
        "SPDX-License-Identifier: MIT-0\nand mit or isc": [],
        "Er kommt mit dem Bus. Sent in cc by mail.": [],
    }
    found = {r.doc_id: sorted(r.licences) for r in find_licences(make_docs([*enumerate(texts)])).collect()}
    assert found == {i: sorted(names) for i, names in enumerate(texts.values())}


def test_wrapped_comments_and_following_words(make_docs):
    def wrapped(text, mark, width):
        return "\n".join(mark + line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""])

    texts = [(wrapped(text, mark, width), name) for text, name in ((MIT, "MIT"), (BSD + NAMES, "BSD-3-Clause"))
             for mark in ("# ", " * ", "// ", "dnl ", "") for width in (30, 61)]
    texts += [("Licensed under the MIT License - see the LICENSE file for details", "MIT"),
              ("Our parser is licensed under the\nApache License, Version 2.0 (the \"License\");", "Apache-2.0"),
              ("Copyright 2020 A. Author\n" + MIT, "MIT")]
    docs = make_docs([(i, text) for i, (text, _) in enumerate(texts)])
    assert {r.doc_id: r.licences for r in find_licences(docs).collect()} == {
        i: [name] for i, (_, name) in enumerate(texts)}


GNU = ("This {what} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {kind}General Public "
       "License as\n * published by the Free Software Foundation, either version {version} of the License, or (at your option) "
       "any later version.")


def test_licences_of_one_family_are_told_apart(make_docs):
    texts = {
        GNU.format(what="program", kind="", version="3"): ["GPL-3.0"],
        GNU.format(what="library", kind="Lesser ", version="3"): ["LGPL-3.0"],
        GNU.format(what="library", kind="Lesser ", version="2.1"): ["LGPL-2.1"],
        GNU.format(what="program", kind="Affero ", version="3"): ["AGPL-3.0"],
        "The parser is MIT licensed, as is the rest.": ["MIT"],
        "Name: parser\nLicense: MIT\n\nA parser.": ["MIT"],
        "Licensed under the EPL 2.0.": ["EPL-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Diese License mit vielen Worten sagt nichts.": [],
        "The epl 2 table and an apache helicopter.": [],
    }
    found = {r.doc_id: sorted(r.licences) for r in find_licences(make_docs(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))
