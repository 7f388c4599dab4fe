"""Secrets in texts: a pattern finds candidates, a random forest removes the false ones.

Long runs of letters and digits with at least one digit are candidates, and so are the
values of known key formats and whatever is assigned to a credential's name. The forest judges each by its length, the transitions between
kinds of characters, how much of it dictionary words cover, the path it was found under and
the words around it. It is trained on labelled findings.

All of this is DataFrame expressions and MLlib; texts are read once to find candidates and
once to count words, and everything after that works on the few findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare

#: Formats of keys that services give out with a fixed prefix.
KEY_FORMATS = r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}|xox[abp]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}"
#: Names that credentials are assigned to.
NAMES = r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credentials?)"
#: Such a name and an assignment sign, directly before a candidate.
CREDENTIAL = rf"(?i){NAMES}[\"']?\s*[:=]+\s*[\"']?$"
#: Where a credential's value begins. The first condition is cheap and rules out nearly every place.
VALUE_BEGINS = rf"(?:(?<=[:=])|(?<=[:=\s][\s\"']))(?<=[:=]\s{{0,40}}[\"']?)(?<=(?i:{NAMES})[\"']?\s{{0,40}}[:=]{{1,3}}\s{{0,40}}[\"']?)"
#: Its whole value: up to the closing quote, or else to white space, without punctuation that closes a clause or a field.
#: The search for that punctuation starts only where a run of it begins, or it would look over a long run again and again.
VALUE = (
    r"(?:(?<=\")(?:[^\"\\\r\n]|\\.){4,}+(?=\")|(?<=')(?:[^'\\\r\n]|\\.){4,}+(?=')"
    r"|(?![\"':=])\S{4,}?(?<![,;.)\]}>\"'])(?=[,;.)\]}>\"']*+(?:\s|$)|[\"']?[,;}]++[\"']))"
)
#: Other candidates start where no longer run contains them.
CANDIDATE = rf"{VALUE_BEGINS}{VALUE}|(?<![A-Za-z0-9_+/-])(?:(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{{12,}}={{0,2}}|{KEY_FORMATS})"
ASSIGNED = r"[:=]\s*[\"']?$"
#: Words that mark examples, near a candidate or in its path. Domain names such as example.com do not.
EXAMPLE = r"(?i)(?<![a-z.@])(?:examples?|samples?|dummy|placeholder|changeme|fixtures?|mock|tests?)(?![a-z]|\.(?:com|org|net))"
#: Values that stand for a secret instead of being one: placeholder words, names to fill in, and repeated or sequential characters.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?-?me|redacted|your[_-]|^(?:none|null|true|false|undefined)$"
    r"|^<[^<>]*>$|^\$?\{.*\}$|^(.{1,4})\1{2,}$|(.)\2{7}|0?12345678|abcdefgh"
)
#: Values that are code: a call, an index, or a name with parts.
CODE = r"^[A-Za-z_][A-Za-z_.]*[(\[]|^[a-z]+(?:\.[a-z_]+)+$"
#: A single word, and how much of it dictionary words must cover for it to be an ordinary one.
SINGLE_WORD, COVERED = r"^\p{L}+[.!?]?$", 0.8
#: Characters kept before and after a candidate.
CONTEXT_CHARS = 60

#: Runs of letters in a candidate that a dictionary word can cover, and words that stand alone in a text.
LETTERS = r"[a-z]{4,}"
WORD = rf"(?<![\p{{L}}0-9_+/=-]){LETTERS}(?![\p{{L}}0-9_+/=-])"
#: Different values of each label that the forest learns from, at most.
TRAINING_VALUES = 10_000
FEATURES = [
    "length", "transitions", "digit_share", "upper_share", "dictionary_share",
    "path_depth", "example_path", "named", "assigned", "example_near",
]
REDACTED = "<secret>"


def candidates(docs: DataFrame) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text, source): which one of its text (``nth`` from 0), start, value and surroundings.

    Rows that repeat a document's id and text give its candidates once.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    between = F.split("text", CANDIDATE, -1)
    parts = docs.filter("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("path"),
        F.posexplode(F.arrays_zip(
            found.alias("value"), between.alias("before"), F.slice(between, 2, 1 << 30).alias("after"),
            F.concat(F.array(F.lit("")), found).alias("last"),
        )).alias("nth", "part"),
    ).filter("part.value IS NOT NULL")
    cut = parts.select(
        "doc_id", "text_hash", "path", "nth", F.col("part.value").alias("value"), F.length("part.before").alias("gap"),
        F.right(F.concat("part.last", "part.before"), F.lit(CONTEXT_CHARS)).alias("before"), F.left("part.after", F.lit(CONTEXT_CHARS)).alias("after"),
    ).dropDuplicates(["doc_id", "text_hash", "nth"])
    upto = Window.partitionBy("doc_id", "text_hash").orderBy("nth")
    start = F.sum(F.col("gap") + F.length("value")).over(upto) - F.length("value")
    return cut.withColumn("start", start).drop("gap")


def dictionary(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words of four letters or more in candidates that also stand alone in the texts, more than once in all of them.

    Parts of keys do not stand alone, so a key that is repeated adds no words.
    """
    texts = docs.filter("text IS NOT NULL").select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
    counted = texts.groupBy("word").count().filter("count > 1")
    wanted = found.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit(LETTERS), F.lit(0))).alias("word")).distinct()
    return wanted.join(counted, "word").select("word")


def _matches(text: str, pattern: str) -> Column:
    return F.coalesce(F.col(text).rlike(pattern), F.lit(False)).cast("double")


def featured(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the columns FEATURES."""
    key = ["doc_id", "text_hash", "nth"]
    parts = found.select(*key, F.explode(F.regexp_extract_all(F.lower("value"), F.lit(LETTERS), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy(*key).agg(F.sum(F.length("word")).alias("covered"))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    size = F.length("value").cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    return found.alias("f").join(covered.alias("c"), same, "left").select(
        "f.*", size.alias("length"), (F.length(kinds) - 1).cast("double").alias("transitions"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / size).alias("digit_share"),
        (F.length(F.regexp_replace("value", "[^A-Z]", "")) / size).alias("upper_share"),
        (F.coalesce("c.covered", F.lit(0)) / size).alias("dictionary_share"),
        F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double").alias("path_depth"),
        _matches("path", EXAMPLE).alias("example_path"), _matches("before", CREDENTIAL).alias("named"),
        _matches("before", ASSIGNED).alias("assigned"),
        F.greatest(_matches("before", EXAMPLE), _matches("after", EXAMPLE)).alias("example_near"),
    )


def labels_by_format(features: DataFrame) -> DataFrame:
    """Labelled findings (doc_id, text_hash, nth, secret) for corpora that nobody has reviewed yet.

    Keys of a known format and values assigned to a credential's name are secrets, unless
    the value itself says otherwise: placeholders, code, and ordinary words as in "password:
    required". The path and the words around it decide nothing here. Numbers without letters, such
    as card and order numbers, are not secrets. Other candidates stay unlabelled and are left to the forest.
    """
    word = F.col("value").rlike(SINGLE_WORD) & (F.col("dictionary_share") >= COVERED)
    harmless = F.col("value").rlike(PLACEHOLDER) | F.col("value").rlike(CODE) | word
    real = F.col("value").rlike(rf"^(?:{KEY_FORMATS})$") | (F.col("named") == 1)
    secret = F.when(real, ~harmless).when(F.col("value").rlike(r"^[0-9_+/=-]+$"), False)
    return features.select("doc_id", "text_hash", "nth", secret.alias("secret")).filter("secret IS NOT NULL")


def train(features: DataFrame, labels: DataFrame, seed: int = 5) -> PipelineModel | None:
    """A forest fitted on labelled findings; None without labels of both kinds.

    A value is one row for each label, whose weight grows with the logarithm of its occurrences,
    and at most TRAINING_VALUES rows of either label are taken. Both labels weigh the same in all.
    """
    same = [features[c].eqNullSafe(labels[c]) for c in ("doc_id", "text_hash", "nth")]
    known = features.join(labels.filter("secret IS NOT NULL"), same)
    values = known.groupBy("secret", "value").agg(F.min(F.struct(*FEATURES)).alias("seen"), F.log2(F.count("*") + 1).alias("weight"))
    order = Window.partitionBy("secret").orderBy(F.xxhash64("value"), "value")
    taken = values.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TRAINING_VALUES)
    known = taken.select("seen.*", "weight", F.col("secret").cast("double").alias("label")).checkpoint()
    totals = {r[0]: r[1] for r in known.groupBy("label").agg(F.sum("weight")).collect()}
    if len(totals) < 2:
        return None
    balanced = F.col("weight") / F.when(F.col("label") == 1, totals[1.0]).otherwise(totals[0.0]) * known.count()
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, featureSubsetStrategy="sqrt", seed=seed, weightCol="weight")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known.withColumn("weight", balanced))


def scan(docs: DataFrame, labels: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Judged candidates of ``docs`` (doc_id, text, source).

    ``labels`` has reviewed findings (doc_id, text_hash, nth, secret); without it, findings
    label themselves by their format. Returns ``doc_id``, ``text_hash`` and ``nth``, which
    name the candidate, ``start`` (characters from 0), ``length``, ``probability`` and
    ``is_secret``. Without labels of both kinds nothing is known to be false, and every
    candidate counts as a secret. Null and empty texts have no candidates; a null source
    or doc_id changes nothing else. Other columns are ignored. No rows give no rows.
    """
    prepare(docs.sparkSession)
    found = candidates(docs).checkpoint()
    features = featured(found, dictionary(docs, found)).checkpoint()
    forest = train(features, labels_by_format(features) if labels is None else labels)
    if forest is None:
        judged = features.withColumn("probability", F.lit(1.0))
    else:
        judged = forest.transform(features).withColumn("chances", vector_to_array("probability"))
        judged = judged.withColumn("probability", F.col("chances")[1])
    return judged.select(
        "doc_id", "text_hash", "nth", F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"),
        "probability", (F.col("probability") >= threshold).alias("is_secret"),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every finding that is a secret replaced by REDACTED; all rows and columns stay, whatever their names."""
    marks = findings.filter("is_secret").groupBy("doc_id", "text_hash").agg(F.collect_set("nth").alias("marks"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row.text")
    between, found = F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(found, lambda value, n: F.when(F.array_contains("marks", n), REDACTED).otherwise(value))
    joined = F.array_join(F.flatten(F.zip_with(between, shown, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.when(F.col("marks").isNull(), text).otherwise(joined)
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash"))
    return rows.join(marks, same, "left").select(*[changed.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
