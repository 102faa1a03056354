"""Personal data in documents: emails, IP addresses, card and phone numbers.

Four patterns with checks give the base spans. Loose generators propose further spans that
may overlap them or each other, such as a phone number run together with a card number.
Boosted trees score each proposal on its format and on the text around it, and a threshold
per kind, calibrated for a wanted precision on proposals that the trees did not learn from,
selects what is added.

The trees learn from proposals whose truth is known. Examples touch a base span of their kind
or show by form or context what they are; counter-examples fail their check or stand where
other numbers and plain sentences do. All else is open, such as most national phone numbers,
and is only scored. Equal examples are counted and weigh as often as they occur, so the trees and
thresholds come from all of them at little cost. Known proposals are added or left out by what is known. Features leave out what the base patterns ask for ("+" and "@"), so a
number or address looks the same in each way of writing it. The fitted trees are turned into
one column expression, so scoring needs no shuffle.

Spans count characters (code points), end exclusive. Defined results: a null or empty text
has no spans. Repeated rows get the same spans. Where the data holds no examples or no
counter-examples, every proposal is added that is not known to be false.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import let, read_table, row_of, save_table

KINDS = ("email", "ip", "card", "phone")
# The look-behinds and possessive loops change no match; they keep long runs linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
AT = r"(?:\x20?[\[(](?:@|(?i:at))[\])]\x20?|\x20?@\x20?|\x20(?i:at)\x20)"
DOT = r"(?:\x20?[\[(](?:\.|(?i:dot))[\])]\x20?|\x20(?i:dot)\x20|\x20\.\x20?|\.(?:\x20(?=(?:com|net|org|edu|gov)\b))?)"
IP_DOT = r"(?:\x20?[\[(](?:\.|(?i:dot))[\])]\x20?|\x20(?i:dot)\x20)"
PROPOSED = {
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}+(?:{IP_DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"
          r"|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{AT}[A-Za-z0-9-]{{1,63}}+(?:{DOT}[A-Za-z0-9-]{{2,63}}+){{1,4}}"
             r"(?!\x20?(?:@|[\[(](?:@|(?i:at))[\])])|\x20(?i:at)\x20[A-Za-z0-9-]++\x20(?i:dot)\x20)",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# Text without any of these has neither base spans nor proposals.
HINT = r"(?i)[0-9@]|[\[(]at[\])]|\x20at\x20[a-z0-9-]++(?:\x20?[\[(]?dot|\x20?[\[(]?\.[\])]?\x20?[a-z])"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# What stands before a proposal can tell what it is. "Look at example.com" is no address.
CONTACT = {"email": r"(?i)(?:mail|contact|write)(?:\x20(?:me|us|to|at))*\s*:?\s*$",
           "phone": r"(?i)\b(?:phone|call|tel|telephone|fax|mobile)\b"}
OTHER_NUMBER = (r"(?i)(?:\b(?:order|invoice|item|part|serial|model|isbn|id|ref|reference|version|ticket|tracking)"
                r"[.:]?\s*#?|[#$\u20ac\u00a3]\s*|[0-9][.,]?|(?<![0-9])(?!00)[0-9]{3,}[\x20-])$")
MARKED = r"@|[\[(](?i:at)[\])]|[\x20\[(](?i:dot)[\x20\])]"


@dataclass(frozen=True)
class PersonalDataRules:
    precision: float = 0.95  # wanted of added spans, on proposals that were not learned from
    trees: int = 10
    depth: int = 3


def running_total(values: Column) -> Column:
    """Sums of the first one, two, ... values. Works in blocks, to stay near linear."""
    def plain(v: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("out"))
        return F.aggregate(v, start, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.concat(a["out"], F.array(a["sum"] + x)).alias("out")))["out"]

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x))
        return let(F.concat(F.array(F.lit(0).cast("long")), plain(sums)), lambda before: F.flatten(
            F.transform(blocks, lambda b, k: F.transform(plain(b), lambda x: x + before[k]))))

    last = F.greatest(F.floor((F.size(values) - 1) / 256), F.lit(0)).cast("int")
    return let(F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * 256 + 1, 256)), joined)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: value, start, end, and up to 30 characters around."""
    def placed(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("long"))
        return let(running_total(steps), lambda ends: F.transform(found, lambda m, i: F.struct(
            m.alias("value"), (ends[i] - F.length(m)).alias("start"), ends[i].alias("end"),
            F.right(gaps[i], F.lit(30)).alias("before"), F.left(gaps[i + 1], F.lit(1)).alias("after"))))

    kind = "array<struct<value:string,start:bigint,end:bigint,before:string,after:string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) == 0, F.array().cast(kind)).otherwise(
        let(F.split(text, pattern, -1), lambda gaps: placed(f, gaps)).cast(kind)))


def _passes_luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("i"), F.lit(0).alias("sum")),
                        lambda a, d: F.struct((a["i"] + 1).alias("i"), (a["sum"] + F.when(
                            a["i"] % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int"))))
                            .alias("sum")))
    return total["sum"] % 10 == 0


def _checked(kind: str, m: Column) -> Column:
    digits = F.regexp_replace(m["value"], "[^0-9]+", "")
    if kind == "ip":
        return m["value"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _is_other(kind: str, m: Column) -> Column:
    """Whether a proposal is known to be something else."""
    if kind == "email":
        return ~m["value"].rlike(MARKED) & ~m["before"].rlike(CONTACT[kind])
    return m["before"].rlike(OTHER_NUMBER) if kind == "phone" else F.lit(False)


def _known(kind: str, m: Column) -> Column:
    """1 or 0 if form and context tell whether a proposal is right, else null."""
    if kind == "ip":
        parts = F.regexp_replace(m["value"], "[^0-9]+", ".")
        return F.when(m["value"].contains(":") | parts.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), 1.0).otherwise(0.0)
    sure = {"email": m["value"].rlike(r"[\[(](?i:at)[\])]"), "card": F.lit(False),
            "phone": m["value"].startswith("(") | m["before"].rlike(CONTACT["phone"])}[kind]
    return F.when(_is_other(kind, m) | ~_checked(kind, m), 0.0).when(sure, 1.0)


def _features(kind: str, m: Column) -> Column:
    value = m["value"]
    if kind == "email":
        value = F.regexp_replace(F.regexp_replace(value, AT, "@"), DOT, ".")
    elif kind == "phone":
        value = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20-]?", "")
    digits = F.length(F.regexp_replace(value, "[^0-9]+", ""))
    facts = [F.lit(KINDS.index(kind)), F.length(value), digits, digits / F.length(value),
             F.length(F.regexp_replace(value, r"[^\x20().-]+", "")), m["before"].rlike(r"[\p{L}]$"),
             m["before"].rlike(r"[0-9][\x20.-]?$"), m["before"].rlike(r"(?:^|\s)$"), m["after"].rlike(r"\p{L}"),
             _is_other(kind, m), _checked(kind, m)]
    return F.array(*[f.cast("double") for f in facts])


def _found(text: Column) -> Column:
    """Base spans, and proposals outside them with features and label, as one struct."""
    def span(kind: str, m: Column, name: str, value: Column) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        m["end"].alias("end"), value.alias(name))

    def of_kind(kind: str, pattern: str, name: str, value) -> Column:
        return F.transform(matches(text, pattern), lambda m: span(kind, m, name, value(kind, m)))

    tried = F.flatten(F.array(*[of_kind(k, p, "good", _checked) for k, p in BASE.items()]))
    proposals = F.flatten(F.array(*[of_kind(k, p, "seen", lambda kind, m: F.struct(
        _features(kind, m).alias("facts"), _known(kind, m).alias("known"))) for k, p in PROPOSED.items()]))

    def label(all_tried: Column, p: Column) -> Column:
        return F.coalesce(p["seen"]["known"], F.when(F.exists(all_tried, lambda t: (
            t["start"] < p["end"]) & (p["start"] < t["end"]) & (t["kind"] == p["kind"]) & t["good"]), 1.0))

    return let(tried, lambda t: F.struct(
        F.transform(F.array_sort(F.filter(t, lambda x: x["good"])),
                    lambda x: F.struct(x["start"], x["kind"], x["end"])).alias("base"),
        F.transform(proposals, lambda p: F.struct(
            p["start"], p["kind"], p["end"], p["seen"]["facts"].alias("facts"), label(t, p).alias("label"))).alias("proposed")))


def _tree_column(node, facts: Column) -> Column:
    """A fitted tree as nested conditions on the features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(facts, F.lit(split.featureIndex())) <= float(split.threshold()),
                  _tree_column(node.leftChild(), facts)).otherwise(_tree_column(node.rightChild(), facts))


def _best_case(share: float, n: int, z: float = 1.645) -> float:
    """Upper end of the 90% Wilson interval of a share among n: a few proposals disprove little."""
    spread = z * math.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) + spread) / (1 + z * z / n)


def _fit_score(examples: DataFrame, rules: PersonalDataRules):
    """Function from features to a score between 0 and 1, learned from counted examples."""
    parts = []
    if examples.select("label").distinct().count() == 2:
        # with so many bins Spark looks for split points in every row
        bins = max(32, math.isqrt(examples.count()) + 1)
        model = GBTClassifier(maxIter=rules.trees, maxDepth=rules.depth, maxBins=bins, weightCol="n", seed=1).fit(
            examples.select(array_to_vector("facts").alias("features"), "label", F.col("n").cast("double").alias("n")))
        parts = [(float(w), t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def score(facts: Column) -> Column:
        if not parts:  # nothing to tell apart: the last two features say what is known to be false
            return F.when((F.get(facts, F.lit(9)) == 0) & (F.get(facts, F.lit(10)) == 1), 1.0).otherwise(0.0)
        total = F.lit(0.0)
        for weight, root in parts:
            total = total + weight * _tree_column(root, facts)
        return F.round(1 / (1 + F.exp(-2 * total)), 2)

    return score


def labelled_examples(found: DataFrame) -> DataFrame:
    """How often each kind, features and label occur together, in two halves."""
    half = F.pmod(F.xxhash64("id", "p.start", "p.kind"), F.lit(2))
    return (found.select("id", F.explode("found.proposed").alias("p")).where("p.label IS NOT NULL")
            .groupBy(F.col("p.kind").alias("kind"), F.col("p.facts").alias("facts"), F.col("p.label").alias("label"),
                     half.alias("half")).agg(F.count(F.lit(1)).alias("n")))


def fit_selector(found: DataFrame, rules: PersonalDataRules):
    """Function from a proposal to whether it is selected.

    Evidence decides where there is some; the trees learn from these proposals and decide the rest.
    Each half of the proposals is scored by trees that learned from the other one, which gives the
    thresholds. The trees that select learn from both.
    """
    examples = save_table(labelled_examples(found), "labelled-spans")
    halves = [_fit_score(examples.where(F.col("half") != i), rules) for i in (0, 1)]
    score = _fit_score(examples, rules)
    unseen = F.when(F.col("half") == 0, halves[0](F.col("facts"))).otherwise(halves[1](F.col("facts")))
    # at most 101 scores a kind
    seen = (examples.groupBy("kind", unseen.alias("score"))
            .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
            .orderBy("kind", F.desc("score")).collect())
    # A threshold lies halfway between the lowest score that keeps the precision and the next one
    # below it. No labelled proposal may reach it, but open ones can.
    least = dict.fromkeys(range(len(KINDS)), 1.0)
    below = dict.fromkeys(range(len(KINDS)), 0.0)
    sums: dict[int, tuple[float, int]] = {}
    for row in seen:
        right, n = sums.get(row.kind, (0.0, 0))
        sums[row.kind] = right, n = right + row.right, n + row.n
        if _best_case(right / n, n) >= rules.precision:
            least[row.kind], below[row.kind] = row.score, 0.0
        else:
            below[row.kind] = max(below[row.kind], row.score)

    def selected(p: Column) -> Column:
        thresholds = F.array(*[F.lit((least[k] + below[k]) / 2) for k in range(len(KINDS))])
        return F.coalesce(p["label"] == 1, score(p["facts"]) >= F.get(thresholds, p["kind"]))

    return selected


def personal_data_spans(df: DataFrame, rules: PersonalDataRules = PersonalDataRules(),
                        carry: list[str] | None = None) -> DataFrame:
    """row (the carried columns, all by default), base and spans: arrays of (start, kind, end).

    Texts are searched once; what was found is stored, and the trees learn and score there.
    """
    text = F.when(df["text"].rlike(HINT), df["text"]).otherwise("")
    found = save_table(df.select(row_of(df, carry), F.xxhash64(df["text"]).alias("id"),
                                 _found(text).alias("found")), "found-spans")
    selected = fit_selector(found, rules)
    base, proposed = F.col("found.base"), F.col("found.proposed")
    added = F.filter(proposed, lambda p: ~F.exists(base, lambda b: (b["start"] < p["end"])
                                                   & (p["start"] < b["end"])) & selected(p))
    added = F.transform(added, lambda p: F.struct(p["start"], p["kind"], p["end"]))
    return found.select("row", base.alias("base"), F.array_sort(F.concat(base, added)).alias("spans"))


def span_text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(df: DataFrame, rules: PersonalDataRules = PersonalDataRules()) -> DataFrame:
    """df with each span, or group of overlapping spans, replaced by its kind in brackets."""
    found = personal_data_spans(df, rules)
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def write(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
        done = F.aggregate(spans, start, lambda a, s: F.struct(
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
                a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.get(marks, s["kind"]))).alias("out"),
            F.greatest(a["at"], s["end"]).alias("at")))
        return let(done, lambda d: F.concat(d["out"], F.substring(
            text, (d["at"] + 1).cast("int"), F.lit(2**31 - 1))))

    text = F.col("row.text")
    clean = F.when(F.size("spans") == 0, text).otherwise(write(text, F.col("spans")))
    columns = {c: F.col(f"row.`{c}`") for c in df.columns} | {"text": clean}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") == 0, columns["n_chars"]).otherwise(
            F.length(clean).cast("long"))
    return found.select(*[value.alias(name) for name, value in columns.items()])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every stored document."""
    found = personal_data_spans(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
