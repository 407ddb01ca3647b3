"""Secrets in texts: candidates by pattern, false ones removed by a random forest.

Everything runs as DataFrame expressions and Spark's own forest. A candidate
is a long run of key-like characters with a digit in it, or any value that is
assigned to a secret's name. What it looks like, how much of it common words explain, where it lies and which words surround it
decide whether it is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A long run of key characters with a digit; "=" only ends it, and what is itself given a value is a name.
KEY_LIKE = r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*+[0-9])[A-Za-z0-9/+_-]{16,}+(?:=++(?![^\s\"',;)}\]]))?+(?!=)"
#: Whatever is assigned to a secret's name: in quotes as a whole, else up to a space or separator.
_NAMED = r"(?<=(?i:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth)[\w-]{0,24}[\"']?[ \t]{0,3}[=:][ \t]{0,3}"
ASSIGNED = (
    r"(?<=[=:][ \t]{0,3}[\"']?)(?:" + _NAMED + r"\")[^\"\n]++(?=\")|" + _NAMED + r"')[^'\n]++(?=')|" + _NAMED + r")[^\s\"',;=:][^\s\"',;]*+)"
)
CANDIDATE = f"{ASSIGNED}|{KEY_LIKE}"
#: Names that are given secrets, and names that are given harmless digests and ids.
SECRET_NAMES = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private|auth|credential|bearer)"
HARMLESS_NAMES = r"(?i)(sha\d*|md5|commit|checksum|digest|integrity|uuid|revision|etag|build|version|invoice|order|phone|card)"
#: Words that explain parts of a candidate that is no secret.
DICTIONARY = ("example", "sample", "test", "dummy", "your", "user", "name", "data", "file", "index", "image", "config", "version",
              "default", "number", "value", "public", "static", "assets", "the", "and", "for", "with", "that", "this", "from")


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, path, line (from 1), start and end in the line, value, before, after.

    ``before`` and ``after`` are the text of the line up to the neighbouring
    candidate. Texts are cut into lines first, so a long text is many rows.
    """
    lines = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.col(path).alias("path"), F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    cut = lines.where(F.col("content").rlike(CANDIDATE)).withColumns({
        "values": F.regexp_extract_all("content", F.lit(CANDIDATE), F.lit(0)), "gaps": F.split("content", CANDIDATE, -1),
    })
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    sizes = F.zip_with("gaps", "values", lambda g, v: F.struct(F.length(g).alias("gap"), F.coalesce(F.length(v), F.lit(0)).alias("size")))
    starts = F.aggregate(sizes, empty, lambda a, s: F.struct(
        (a["end"] + s["gap"] + s["size"]).alias("end"), F.array_append(a["starts"], a["end"] + s["gap"]).alias("starts")
    ), lambda a: a["starts"])
    gaps = F.col("gaps")
    each = F.zip_with("values", starts, lambda v, s: F.struct(v.alias("value"), s.alias("start")))
    parts = F.transform(each, lambda e, i: F.struct(
        e["value"].alias("value"), e["start"].alias("start"), F.right(F.get(gaps, i), F.lit(80)).alias("before"),
        F.left(F.get(gaps, i + 1), F.lit(80)).alias("after"),
    ))
    found = cut.select("doc_id", "path", (F.col("line") + 1).alias("line"), F.explode(parts).alias("part"))
    return found.where("part.value is not null").select(
        "doc_id", "path", "line", "part.*", (F.col("part.start") + F.length("part.value")).alias("end")
    )


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Numbers that describe a candidate, by name."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    def says(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    covered = size - F.length(F.regexp_replace(value, "(?i)(" + "|".join(dictionary) + ")", ""))
    return {
        "length": size.cast("double"),
        "transitions": share(r"(?<=[a-z])[A-Z0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z])[a-z0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "marks": share("[/+_=-]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hexadecimal": says("value", r"^[0-9a-fA-F]+$"),
        "dictionary": covered / size,
        "test_path": says("path", r"(?i)(test|example|sample|doc|fixture|lock)"),
        "assigned": says("before", r"[=:]\s*[\"']?$"),
        "quoted": says("before", r"[\"']$") * says("after", r"^[\"']"),
        "secret_name": says("before", SECRET_NAMES + r"\W{0,4}\w*\W{0,4}$"),
        "harmless_name": says("before", HARMLESS_NAMES + r"\W{0,4}\w*\W{0,4}$"),
    }


def fit_secret_filter(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest from findings (value, path, before, after) with a ``label``, 1 for a real secret.

    Null labels are left out. None when the labels are not of both kinds.
    """
    made = features()
    rows = findings.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double"), *(c.alias(n) for n, c in made.items())).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featuresCol="features", labelCol="label")
    assembler = VectorAssembler(inputCols=list(made), outputCol="features")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def scan_secrets(documents: DataFrame, model: PipelineModel | None, path: str = "source") -> DataFrame:
    """Every candidate with its ``score`` and whether it ``is_secret`` (0.5 or more).

    Texts that are null or empty have no candidates. Without a model the score
    is null and every candidate counts as a secret.
    """
    found = find_candidates(documents, path)
    if model is None:
        return found.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    own = found.columns
    judged = model.transform(found.withColumns(features()))
    scored = judged.withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("score") >= 0.5).select(*own, "score", "is_secret")


# Signs by which candidates are labelled where no reviewed findings exist: known key formats, names that are given secrets, placeholders.
KNOWN_FORMATS = (
    r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^github_pat_\w{22,}$|^xox[abprs]-[\w-]{10,}$|^AIza[\w-]{35}$"
    r"|^[sr]k[-_](live|test|proj|ant)?[-_]?[A-Za-z0-9_-]{20,}$|^glpat-[\w-]{20,}$|^eyJ[\w-]{10,}"
)
GIVEN = r"(?i)(token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth|\bkey)[\w-]*[\"']?\s*[=:]\s*(bearer\s+)?[\"']?$"
PLACEHOLDER = r"(?i)example|sample|dummy|your|change.?me|placeholder|x{4}|\*{3}|^[<$%{]"


def is_likely_real() -> Column:
    """Label for candidates without a review.

    A known key format is real, and so is a value that looks random and is
    given to a secret's name, whatever its form or quotes.
    """
    value = F.col("value")
    kinds = sum(value.rlike(p).cast("int") for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
    random = (kinds >= 2) & (F.size(F.array_distinct(F.split(value, ""))) >= 6) & ~value.rlike(PLACEHOLDER)
    return value.rlike(KNOWN_FORMATS) | F.col("before").rlike(GIVEN) & random
