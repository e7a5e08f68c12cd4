"""Finding personal data: strict formats, and more candidates judged by boosted trees.

Strict patterns with their checks (address parts, check digits, digit counts)
give the certain spans. Loose generators then propose further, overlapping
spans, such as card numbers with dots, phone numbers without a country code
or addresses with [at]. Gradient-boosted trees judge these by their format and
surroundings. What sets strict formats apart is taken off before the trees look,
so what they learn from certain findings holds for looser ones too. All work
runs as Spark expressions on each row.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import full_text, stored
from .spans import overlaps, spans

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run of its characters begins or where the last
# match ended; saying so keeps long runs from being tried at every character.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9.-]*[A-Za-z0-9]",
    "number": r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
FEATURES = ("length", "digits", "groups", "dots", "dashes", "blanks", "at", "reference", "fails", "glued_before", "glued_after")
#: Words before a candidate that tell what it is: personal data, or the number of a thing.
CONTACT = r"(?i)(?<![\p{L}\p{N}])(phone|tel|telephone|mobile|cell|call|fax|e-?mail|mail|card|visa)(\x20(number|no|nr))?[^\p{L}\p{N}]{0,4}$"
REFERENCE = r"(?i)(?<![\p{L}\p{N}])(part|order|item|invoice|serial|model|version|isbn|article|ref|id)(\x20(number|no|nr))?[^\p{L}\p{N}]{0,4}$"
#: Documents to learn from, about.
SAMPLE = 20_000
#: Candidates without any evidence are mostly false, but not surely: each counts this much.
UNSURE = 0.1
#: Weighted share of false candidates that the threshold lets through.
FALSE_SHARE = 0.05


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, span: Column) -> Column:
    value, digits = span["value"], _digits(span["value"])
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("long"), F.lit(999)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    return F.filter(spans(text, STRICT[kind]), lambda s: _passes(kind, s))


def _candidates(text: Column) -> Column:
    """Loose candidates with their features."""

    def described(span: Column) -> Column:
        value = span["value"]
        before = F.substring(text, span["start"].cast("int"), F.lit(1))
        after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
        start = span["start"].cast("int")
        ahead = F.substring(text, F.greatest(start - 23, F.lit(1)), F.least(start, F.lit(24)))
        # Strict phone numbers have a country code and strict addresses an @: looser ones then look alike.
        core = F.regexp_replace(value, r"^\+([0-9]{1,3}[\x20.-]+)?", "")
        core = F.regexp_replace(core, r"\x20?[\[(]at[\])]\x20?", "@")

        # A number as long as a card's with a wrong check digit, or four parts that are no address.
        fails = (
            F.when(F.length(_digits(value)).between(13, 19), ~_passes("card", span))
            .when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), ~_passes("ip", span))
            .otherwise(F.lit(False))
        )

        def count(pattern: str) -> Column:
            return F.regexp_count(core, F.lit(pattern))

        features = (
            F.length(core), count("[0-9]"), count("[0-9]+"), count(r"\."), count("-"), count(r"\x20"),
            count("@"), ahead.rlike(REFERENCE).cast("int"), fails.cast("int"),
            ((span["start"] > 0) & before.rlike(r"^[\p{L}0-9_=\"]")).cast("int"), after.rlike(r"^[\p{L}0-9_\"]").cast("int"),
        )
        named = (f.cast("double").alias(n) for n, f in zip(FEATURES, features))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), ahead.rlike(CONTACT).alias("contact"), *named)

    return F.transform(F.concat(*(spans(text, p) for p in LOOSE.values())), described)


def _tree_value(model, features: Column) -> Column:
    """A fitted regression tree as one expression over a struct of features."""
    lines = [line.strip() for line in model.toDebugString.splitlines()[1:] if line.strip()]

    def read(at: int) -> tuple[Column, int]:
        if lines[at].startswith("Predict:"):
            return F.lit(float(lines[at].split(":")[1])), at + 1
        index, most = re.match(r"If \(feature (\d+) <= ([^)]+)\)", lines[at]).groups()
        low, at = read(at + 1)
        high, at = read(at + 1)  # skips the matching "Else"
        return F.when(features[FEATURES[int(index)]] <= float(most), low).otherwise(high), at

    return read(0)[0]


class CandidateJudge:
    """Boosted trees that score loose candidates, with a calibrated threshold."""

    def __init__(self, model, threshold: float):
        self.model, self.threshold = model, threshold

    def accepts(self, candidate: Column) -> Column:
        trees = zip(self.model.trees, self.model.treeWeights)
        return reduce(lambda a, b: a + b, (_tree_value(t, candidate) * w for t, w in trees)) >= self.threshold


def fit_judge(docs: DataFrame, sample: int = SAMPLE) -> CandidateJudge | None:
    """Learn which loose candidates are personal data.

    Uses the candidates of about ``sample`` documents with personal-data
    characters, chosen by a hash of their id. A candidate is true if a strict
    span confirms it or a word such as phone stands before it. It is surely
    false if it belongs to a longer token, fails the check of its kind or a word
    such as invoice stands before it; others count as false with little weight. Half of the documents
    fit the trees; on the other half the threshold is set by the share of false
    candidates among those accepted. Returns None where the sample lacks true or
    false candidates.
    """
    text = full_text()
    eligible = docs.where(text.rlike("[0-9@]"))
    part = int(1_000_000 * sample / max(eligible.count(), 1))
    rows = eligible.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).select("doc_id", text.alias("text"))
    strict = F.concat(*(strict_spans(F.col("text"), k) for k in KINDS))
    found = rows.select("doc_id", strict.alias("strict"), F.explode(_candidates(F.col("text"))).alias("c"))
    surely_false = F.greatest("c.reference", "c.fails", "c.glued_before", "c.glued_after") > 0
    true = F.exists("strict", lambda s: overlaps(s, F.col("c"))) | (F.col("c.contact") & ~surely_false)
    labelled = found.select(
        true.cast("double").alias("label"),
        F.when(true | surely_false, 1.0).otherwise(UNSURE).alias("weight"),
        (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)) == 0).alias("fits"),
        *(F.col(f"c.{name}") for name in FEATURES),
    )
    labelled = stored(labelled, "pii_candidates")
    seen = {(r["fits"], r["label"]) for r in labelled.select("fits", "label").distinct().collect()}
    if not {(True, 0.0), (True, 1.0), (False, 1.0)} <= seen:
        return None
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(data.where("fits"))
    scored = model.transform(data.where("not fits")).select(
        "label", "weight", F.floor(vector_to_array("rawPrediction")[1] * 100).alias("score")
    )
    # Scores run from about -2 to 2, so there are a few hundred steps at most.
    down = W.orderBy(F.desc("score"))
    steps = scored.groupBy("score").agg(F.sum((1 - F.col("label")) * F.col("weight")).alias("false"), F.sum("weight").alias("all"))
    accepted = steps.select("score", (F.sum("false").over(down) / F.sum("all").over(down)).alias("false_share"))
    lowest = accepted.where(F.col("false_share") <= FALSE_SHARE).agg(F.min("score")).first()[0]
    # Below zero the trees themselves hold a candidate to be false.
    return None if lowest is None else CandidateJudge(model, max(lowest / 100, 0.0))


def _kind(candidate: Column) -> Column:
    digits = candidate["digits"]
    return (
        F.when((candidate["at"] > 0) | (digits < 7), "email")
        .when(digits >= 13, "card")
        .when((candidate["dots"] == 3) & (candidate["groups"] == 4), "ip")
        .otherwise("phone")
    )


def personal_data(docs: DataFrame, judge: CandidateJudge | None) -> DataFrame:
    """Find the personal data of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per row of ``docs``: ``doc_id``, one array of strict spans per kind
    (``email``, ``ip``, ``card``, ``phone``; each span has ``start``, ``end``
    and ``value``) and ``added``, the spans with their ``kind`` that only the
    ``judge`` accepts. Strict spans of one kind don't overlap, those of
    different kinds may. A null or empty text has no spans; repeated rows
    repeat in the result. Without a judge nothing is added.
    """
    found = docs.select("doc_id", full_text().alias("text"), *(strict_spans(full_text(), k).alias(k) for k in KINDS))
    added = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    if judge:
        new = F.filter(
            _candidates(F.col("text")),
            lambda c: ~F.exists(F.concat(*KINDS), lambda s: overlaps(s, c)) & judge.accepts(c),
        )
        added = F.transform(new, lambda c: F.struct(_kind(c).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
        added = F.array_distinct(added)
    return found.select("doc_id", *KINDS, added.alias("added"))
