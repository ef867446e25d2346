"""Secrets in documents, with a random forest that removes false findings.

Long runs of letters and digits are candidates, and so is any value assigned to
the name of a credential. Most long runs are not secrets: card numbers, checksums, paths, identifiers. A random forest judges each candidate by
its length, how often its characters change class, how much of it dictionary
words cover, whether it looks like a path, and the words before it. It is
trained on labelled findings, from reviewers if there are any, else on those
that their surroundings settle (see :func:`label_by_context`).

Everything runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinloom.llm.tables import text_of, written

CANDIDATE = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
# Words before a value that name a credential, and words that name other long values.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential|bearer)"
OTHER_WORDS = r"(?i)(sha-?\d*|md5|checksum|digest|commit|revision|uuid|guid|fingerprint|etag|isbn|card|phone|order)"
# A credential's name, an assignment and, as the group, any quoted or unbroken value.
ASSIGNED = (
    r"(?i)(?:token|secret|passw|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or)|credential|bearer)[\w-]{0,40}"
    r"[\"'`\]]{0,2}\s{0,9}(?::=|=>|[:=])\s{0,9}"
    r"(\"(?:[^\"\\\n]++|\\.)++\"|'(?:[^'\\\n]++|\\.)++'|`[^`\n]++`|[\"'`]?[^\s\"'`]\S*(?<![.,;:)\]}>\"'`]))"
)
# Unquoted values that only refer to something: addresses, variables, calls, empty values.
REFERENCE = r"(?i)^(?:\w+://[^@]*$|[$<{%].*|[\w.]+[(\[].*|none|null|nil|true|false)$"
SHORT = 16
# Everyday words in identifiers, paths and placeholders.
DICTIONARY = (
    "example test sample demo dummy placeholder change your default user name file image index page article content "
    "version build release update download upload config service server client data table value number string object "
    "http https www html json xml png jpg pdf src lib bin usr home docs assets static public"
).split()
MAX_TRAINING_FINDINGS = 20_000

FEATURES = [
    "length",
    "class_changes",
    "digit_share",
    "upper_share",
    "dictionary_share",
    "path_marks",
    "quoted",
    "assigned",
    "credential_word",
    "other_word",
    "reference",
]

# The features that a secret standing in plain text lacks.
ASSIGNMENT_FEATURES = ["quoted", "assigned", "credential_word"]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate: document, number of the word where it begins, the candidate and its surroundings."""
    return _long_runs(docs, id_column, text_column).unionByName(_assigned_values(docs, id_column, text_column))


def _first(counts: str, n: Column) -> Column:
    """Sum of the first ``n`` of an array of counts."""
    return F.aggregate(F.slice(counts, F.lit(1), n), F.lit(0), lambda a, b: a + b)


def _assigned_values(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Values assigned to the name of a credential, without those that are a long run as a whole."""
    texts = docs.select(F.col(id_column), text_of(text_column).alias("_text")).where(F.col("_text").rlike(ASSIGNED))
    found = texts.select(
        id_column,
        F.regexp_extract_all("_text", F.lit(ASSIGNED), 0).alias("_whole"),
        F.regexp_extract_all("_text", F.lit(ASSIGNED), 1).alias("_value"),
        F.transform(F.split("_text", ASSIGNED), lambda t: F.regexp_count(t, F.lit(r"\s+"))).alias("_gaps"),
    )
    # White space before a value gives its word number; no run of it crosses the ends of a match.
    each = found.select(
        id_column,
        "_gaps",
        F.transform("_whole", lambda t: F.regexp_count(t, F.lit(r"\s+"))).alias("_inner"),
        F.posexplode(F.arrays_zip("_whole", "_value")).alias("_at", "_hit"),
    )
    whole, word = F.col("_hit._whole"), F.col("_hit._value")
    return each.select(
        id_column,
        (_first("_gaps", F.col("_at") + 1) + _first("_inner", F.col("_at") + 1) - F.regexp_count(word, F.lit(r"\s+"))).alias(
            "word_number"
        ),
        word.alias("word"),
        F.substring(whole, F.lit(1), F.length(whole) - F.length(word)).alias("before"),
        F.regexp_replace(word, "^[\"'`]|[\"'`]$", "").alias("candidate"),
    ).where(~F.col("candidate").rlike(f"^(?:{CANDIDATE})$"))


def _long_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Long runs of letters and digits."""
    words = (
        docs.select(F.col(id_column), text_of(text_column).alias("_text"))
        .where(F.col("_text").rlike(CANDIDATE))
        .select(id_column, F.split("_text", r"\s+").alias("_words"))
    )
    numbered = F.transform("_words", lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    hits = words.select(
        id_column, "_words", F.explode(F.filter(numbered, lambda x: x["word"].rlike(CANDIDATE))).alias("_hit")
    )
    at = F.col("_hit.at")
    before = F.array_join(F.slice("_words", F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3))), " ")
    return hits.select(
        id_column,
        at.alias("word_number"),
        F.col("_hit.word").alias("word"),
        F.when(at > 0, before).otherwise("").alias("before"),
        F.explode(F.regexp_extract_all(F.col("_hit.word"), F.lit(CANDIDATE), 0)).alias("candidate"),
    )


def describe(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the columns in ``FEATURES``."""
    c, word = F.col("candidate"), F.col("word")
    length = F.length(c)
    context = F.concat_ws(" ", "before", F.split_part(word, c, F.lit(1)))
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"
    in_dictionary = length - F.length(F.regexp_replace(F.lower(c), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    values: dict[str, Column] = {
        "length": length,
        "class_changes": F.regexp_count(c, F.lit(changes)) / length,
        "digit_share": F.regexp_count(c, F.lit("[0-9]")) / length,
        "upper_share": F.regexp_count(c, F.lit("[A-Z]")) / length,
        "dictionary_share": in_dictionary / length,
        "path_marks": F.regexp_count(word, F.lit(r"[/\\@]|\.[a-z]{2,4}\b")),
        "quoted": word.rlike("[\"'`]"),
        "assigned": context.rlike(r"[:=]\W*$"),
        "credential_word": context.rlike(CREDENTIAL_WORDS),
        "other_word": context.rlike(OTHER_WORDS),
        # A short word after a colon is prose, as in "the secret: patience".
        "reference": ~word.rlike("[\"'`]")
        & (c.rlike(REFERENCE) | (c.rlike(r"^\p{L}+$") & (length < SHORT) & context.rlike(r":\s*$"))),
    }
    return candidates.withColumns({name: value.cast("double") for name, value in values.items()})


def label_by_context(described: DataFrame) -> DataFrame:
    """``described`` with ``label``: 1 where a credential name is assigned the value, 0 where it is plainly another value.

    Bare numbers, paths, readable identifiers, references and values named as
    checksums are other values. The rest has no label.
    """
    return described.withColumn(
        "label",
        F.when(F.col("reference") == 1, 0.0)
        .when(F.expr("credential_word = 1 and assigned = 1 and dictionary_share < 0.3 and digit_share < 1"), 1.0).when(
            F.expr("digit_share = 1 or path_marks > 1 or dictionary_share > 0.5 or (other_word = 1 and credential_word = 0)"),
            0.0,
        ),
    )


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = 0.5,
    max_training_findings: int = MAX_TRAINING_FINDINGS,
) -> DataFrame:
    """Every candidate with its ``probability`` of being a secret and the verdict ``is_secret``.

    ``labelled`` holds reviewed findings as :func:`describe` returns them, with a
    ``label`` of 0 or 1; without it the forest learns from the candidates that
    their context settles, with and without that context. It is fitted on at most ``max_training_findings``
    different findings per label, chosen by hash, and judges all candidates.
    Without findings of both labels nothing can be learnt: the probability is
    null and every candidate counts as a secret unless its context says otherwise.

    Null and empty texts have no candidates, repeated rows each have their own,
    a null id stays null, and an empty table gives no rows.
    """
    described = written(label_by_context(describe(find_candidates(docs, id_column, text_column))), "secret_candidates")
    known = (labelled or described).where("label is not null").select("label", *FEATURES, F.xxhash64("candidate").alias("_order"))
    if labelled is None:
        # Assignments give the labels. The same secrets without one teach the forest to judge the value itself.
        alone = known.where("label = 1").withColumns({name: F.lit(0.0) for name in ASSIGNMENT_FEATURES})
        known = known.unionByName(alone)
    training = None
    for label in (0.0, 1.0):
        part = known.where(F.col("label") == label).orderBy("_order", *FEATURES).limit(max_training_findings)
        training = part if training is None else training.union(part)
    training = written(training.drop("_order"), "secret_training")
    if training.select("label").distinct().count() < 2:
        settled = F.coalesce(F.col("label") == 0, F.lit(False))
        return described.withColumns({"probability": F.lit(None).cast("double"), "is_secret": ~settled}).drop("label")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", probabilityCol="_probability", numTrees=30, maxDepth=6, seed=7, featureSubsetStrategy="sqrt"
    ).fit(vector.transform(training)).copy()  # the copy has no training summary, which would hold on to the session
    judged = forest.transform(vector.transform(described))
    return judged.select(
        *[c for c in described.columns if c != "label"], vector_to_array("_probability")[1].alias("probability")
    ).withColumn("is_secret", F.col("probability") >= min_probability)


def redact(docs: DataFrame, secrets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each candidate that ``secrets`` marks replaced by ``<secret>`` in its own document.

    Short ones are replaced as whole words only, and those of letters alone only
    where they are assigned, as the same word may stand elsewhere in the text.
    Documents without an id count as one document.
    """
    found = written(
        secrets.where("is_secret").groupBy(F.col(id_column).alias("_id")).agg(F.array_sort(F.collect_set("candidate")).alias("_secrets")),
        "documents_with_secrets",
    )
    # The longest first, so that none is left over inside another.
    longest_first = F.reverse(F.array_sort(F.transform("_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))

    def without(text: Column, secret: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
        start = F.when(secret.rlike(r"^\p{L}+$"), r"(?<=[:=>]\s{0,9}[\"'`]?)").otherwise(r"(?<![\p{L}\p{N}])")
        whole_word = F.regexp_replace(text, F.concat(start, literal), F.lit("<secret>"))
        return F.when(F.length(secret) < SHORT, whole_word).otherwise(F.replace(text, secret, F.lit("<secret>")))

    clean = F.aggregate(longest_first, F.col(text_column), lambda text, s: without(text, s["s"]))
    return (
        docs.join(found, docs[id_column].eqNullSafe(found["_id"]), "left")
        .withColumn(text_column, F.when(F.col("_secrets").isNull(), F.col(text_column)).otherwise(clean))
        .select(docs.columns)
    )
