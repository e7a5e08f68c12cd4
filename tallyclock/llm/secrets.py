"""Finding credentials in texts, with a random forest against false findings.

One generator proposes every long token that could be a key, a token or a
password, another whatever is given to a name such as password. Most are
ordinary: long words, numbers, placeholders, variables. A random forest, trained
on labelled findings, tells them apart by the candidate's length, how its
characters change between letters, digits and signs, how much of it reads like
words, where the document comes from, and the words next to it. It sees keys
with a name such as password once more without it, so what it learns from them
holds for keys without a name too. Everything runs as Spark expressions; only
fitting gathers counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import full_text, stored
from .spans import overlaps, spans

#: Runs of key characters, long enough for a credential.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{12,}+"
#: Formats that only credentials have.
KEY_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,})$"
#: A credential's name and what gives it a value, in prose, settings, code and JSON.
GIVEN = r"(?i)(password|passwd|pwd|secret|token|api_?key)[\"']?[\x20\t]*(?:=>|:=|[=:])[\x20\t]*[\"']?"
SECRET_NAME = GIVEN + "$"
#: What stands for a value: variables, calls that read one, and words to be replaced.
STAND_IN = (
    r"(?i)^[$@%#]?\{|^\$\(|^\$[a-z_][a-z0-9_]*$|^%[a-z0-9_]+%$|^[<\[].*[>\]]$|^<[^>]*$|^[*.x]{3,}$|^(null|none|true|false)$"
    r"|^(os\.|process\.|env[.(\[]|getenv|config[.(\[])"
    r"|(?<![a-z])(example|sample|dummy|placeholder|change[_-]?(me|it|this)|redacted|your|todo|fixme)(?![a-z])"
)
#: Names of long values that are no secrets.
HARMLESS_NAME = r"(?i)(?<![a-z])(commit|revision|checksum|digest|sha[0-9]*|md5|etag|uuid|build|version|order|isbn)[\"']?[\x20\t:=#]*[\"']?$"
#: Tokens without a name that are surely ordinary: words, paths and numbers.
ORDINARY = r"^([A-Za-z]+([/_+-]+[A-Za-z]+)*|[0-9/+_-]+)[/_+-]*$"
#: A credential's name with its value: up to the closing quote, or without quotes
#: up to white space or what ends a value in links and markup.
NAMED = GIVEN.removesuffix(r"[\"']?") + r"(?:\"[^\"\r\n]++\"|'[^'\r\n]++'|[\"']?[^\s\"'&<>]++)"
#: Letter triples that count as word-like; there are 17,576 at most.
TRIPLES = 2_000
NUMBERS = ("length", "changes", "digits", "capitals", "signs", "others", "stand_in", "named", "coverage")
WORDS = ("path", "before", "after")


def _named_values(text: Column) -> Column:
    """Values given to credential names, of any length and with any signs."""

    def value_of(span: Column) -> Column:
        name = F.length(F.regexp_extract(span["value"], "^" + GIVEN, 0))
        rest = F.substring(span["value"], name + 1, F.length(span["value"]))
        # Without a closing quote, punctuation at the end belongs to the sentence.
        value = F.regexp_replace(rest, r"[\"']$|(?<![\"'.,;:)\]}])[.,;:)\]}]+$", "")
        start = span["start"] + name
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    return F.filter(F.transform(spans(text, NAMED), value_of), lambda s: s["value"] != "")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text, with its place and surroundings."""
    text = full_text()

    def around(span: Column) -> Column:
        start, end = span["start"].cast("int"), span["end"].cast("int")
        ahead = F.substring(text, F.greatest(start - 23, F.lit(1)), F.least(start, F.lit(24)))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
            ahead.alias("ahead"), F.substring(text, end + 1, F.lit(24)).alias("behind"),
        )

    rows = docs.select("doc_id", "source", text.alias("text"), _named_values(text).alias("named"))
    text = F.col("text")
    tokens = F.filter(spans(text, CANDIDATE), lambda t: ~F.exists("named", lambda s: overlaps(s, t)))
    found = rows.select("doc_id", "source", F.explode(F.transform(F.concat("named", tokens), around)).alias("c"))
    return found.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), "c.*")


def label_by_format(found: DataFrame) -> DataFrame:
    """Label candidates by evidence that leaves little doubt, as ``label`` 1 or 0.

    True are key formats and values given to a credential's name. False are
    placeholders and variables, also behind such a name, values with a harmless
    name, and tokens without a name that have only letters or only digits. Null,
    so that nothing is learnt from it, is the label of other tokens without a
    name, which may be keys, and of a short plain word without quotes, which may
    be a password or, as in "secret: the", prose.
    """
    value, ahead = F.col("value"), F.col("ahead")
    named = ahead.rlike(SECRET_NAME)
    unclear = value.rlike(r"^\p{L}{1,11}$") & ~ahead.rlike("[\"']$")
    label = (
        F.when(value.rlike(KEY_FORMAT), 1.0)
        .when(value.rlike(STAND_IN) | ahead.rlike(HARMLESS_NAME), 0.0)
        .when(named & ~unclear, 1.0)
        .when(~named & value.rlike(ORDINARY), 0.0)
    )
    return found.withColumn("label", label)


def _triples(value: Column) -> Column:
    word = F.lower(value)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(value) - 2, F.lit(1))), lambda i: F.substring(word, i, F.lit(3)))


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    value = F.col("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    triples = F.array_distinct(_triples(value))

    def last_word(ahead: Column) -> Column:
        return F.lower(F.regexp_extract(ahead, r"(\p{L}+)[^\p{L}]*$", 1))

    return found.select(
        "*",
        F.length("value").cast("double").alias("length"),
        share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]").alias("changes"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("[+/_-]").alias("signs"),
        share("[^A-Za-z0-9+/_-]").alias("others"),
        value.rlike(STAND_IN).cast("double").alias("stand_in"),
        F.col("ahead").rlike(SECRET_NAME).cast("double").alias("named"),
        (F.size(F.filter(triples, lambda t: t.isin(dictionary))) / F.size(triples)).alias("coverage"),
        last_word(F.col("ahead")).alias("before"),
        last_word(F.regexp_replace("ahead", SECRET_NAME, "")).alias("before_name"),
        F.lower(F.regexp_extract("behind", r"^[^\p{L}]*(\p{L}+)", 1)).alias("after"),
    )


class SecretFilter:
    """A fitted forest with the letter triples that count as words."""

    def __init__(self, model: PipelineModel, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    def probability(self, found: DataFrame) -> DataFrame:
        scored = self.model.transform(_features(found, self.dictionary))
        return scored.select("doc_id", "start", "end", "value", vector_to_array("probability")[1].alias("probability"))


def fit_filter(findings: DataFrame, sample: int = 20_000) -> SecretFilter | None:
    """Train the forest on labelled findings.

    ``findings`` has the columns of ``candidates`` and ``label``. Of each label
    about ``sample`` findings are used, chosen by a hash. Returns None unless
    both labels occur.
    """
    counts = {r["label"]: r["count"] for r in findings.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    part = F.pmod(F.xxhash64("doc_id", "start", "value"), F.lit(1_000_000)) / 1_000_000
    chosen = findings.where(F.when(F.col("label") == 1, part < sample / counts[1.0]).when(F.col("label") == 0, part < sample / counts[0.0]))
    chosen = stored(chosen, "labelled_findings")
    common = (
        chosen.where("label = 0")
        .select(F.explode(_triples(F.col("value"))).alias("triple"))
        .where(F.col("triple").rlike("^[a-z]{3}$"))
        .groupBy("triple").count().orderBy(F.desc("count"), "triple").limit(TRIPLES)
    )
    dictionary = [r["triple"] for r in common.collect()]
    stages = [
        FeatureHasher(inputCols=list(WORDS), outputCol="words", numFeatures=64),
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=1),
    ]
    examples = _features(chosen, dictionary)
    keys = examples.where("named = 1").where(F.col("value").rlike("^[A-Za-z0-9+/_-]{12,}$") & ~F.col("value").rlike(ORDINARY))
    examples = examples.unionByName(keys.withColumns({"named": F.lit(0.0), "before": F.col("before_name")}))
    return SecretFilter(Pipeline(stages=stages).fit(examples), dictionary)


def find_secrets(docs: DataFrame, judge: SecretFilter | None, threshold: float = 0.5) -> DataFrame:
    """Find the credentials in every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns a row per finding that the forest gives at least ``threshold``:
    ``doc_id``, ``start`` and ``end`` (characters, end exclusive), ``value``
    and ``probability``. Texts without findings, empty and null ones give no
    row; repeated rows repeat theirs. Without a judge, which needs labelled
    findings of both kinds, only formats that leave no doubt are found.
    """
    found = candidates(docs)
    if judge:
        return judge.probability(found).where(F.col("probability") >= threshold)
    return label_by_format(found).where("label = 1").select("doc_id", "start", "end", "value", F.col("label").alias("probability"))
