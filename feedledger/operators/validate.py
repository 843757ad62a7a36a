"""Typing, validation and de-duplication of landed posting rows and raw JSON records.

Every row either becomes a typed posting or goes to a rejects output with a reason; in
strict mode the first invalid row fails the job instead.  Schemas are declared, never
inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.digests import digest
from feedledger.functions.timeparse import parse_feed_timestamp
from feedledger.spec import POSTINGS, FeedSpec

# API field name -> warehouse column name, for the renamed fields.
API_RENAMES = {
    "id": "job_id",
    "company_name": "company",
    "candidate_required_location": "candidate_location",
}

# Columns of a typed posting row, as produced by validation.
TYPED_COLUMNS = [
    "pull_id", "snapshot_date", "line_no", "job_id", "title", "category", "job_type", "url",
    "company", "company_logo", "publication_date", "candidate_location", "salary",
    "description", "tags", "meta_hash", "meta_business_key_hash",
]

# Integer shapes a JSON id may take in a variant.
INTEGER_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Type names of a JSON null.
NULL_VARIANT_TYPES = ("NULL", "VOID")


class InvalidInputError(ValueError):
    """Raised in strict mode when a row or record fails validation."""


@dataclass
class Validated:
    """Typed rows that passed validation, and the rows that did not."""

    valid: DataFrame
    rejects: DataFrame

    def strict(self) -> DataFrame:
        """Fail on the first invalid row; otherwise return the valid rows."""
        bad = self.rejects.limit(1).collect()
        if bad:
            raise InvalidInputError(f"invalid input row: {bad[0].asDict()}")
        return self.valid


def add_digests(df: DataFrame, spec: FeedSpec = POSTINGS) -> DataFrame:
    """Content digest over the tracked columns and key digest over the business key."""
    return df.withColumns({
        "meta_hash": digest(df, spec.tracked),
        "meta_business_key_hash": digest(df, [spec.key]),
    })


def type_landed_postings(landed: DataFrame) -> Validated:
    """Type the rows of the landed postings table.

    Valid: id present, and publication_date NULL or a real instant spelled
    ``yyyy-MM-dd HH:mm:ss`` with 'T' or a space before the time.  Text is kept as is.
    """
    pub_text = F.col("publication_date")
    pub = parse_feed_timestamp(pub_text)
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(pub_text.isNotNull() & pub.isNull(), F.lit("unparseable publication_date"))
    )
    staged = landed.select(
        "pull_id", "snapshot_date", "line_no",
        F.col("id").alias("job_id"), "title", "category", "job_type", "url",
        F.col("company_name").alias("company"), "company_logo",
        pub.alias("publication_date"), pub_text.alias("publication_text"),
        F.col("candidate_required_location").alias("candidate_location"),
        "salary", "description", "tags", reason.alias("reason"),
    )
    valid = add_digests(staged.where(F.col("reason").isNull())).select(*TYPED_COLUMNS)
    rejects = staged.where(F.col("reason").isNotNull()).select(
        "pull_id", "snapshot_date", "line_no", F.col("job_id").alias("id"),
        F.col("publication_text").alias("publication_date"), "reason",
    )
    return Validated(valid, rejects)


def dedupe_per_pull(typed: DataFrame, keys: tuple[str, ...] = ("pull_id", "job_id")) -> DataFrame:
    """One row per (pull, posting): the greatest content digest, then the greatest logo
    (NULL lowest), then the first file and line.  The result does not depend on input order.

    ``row_number() == 1`` is planned with a per-partition group limit before the shuffle,
    so a posting repeated many times in one pull (a file appended over and over) sends one
    row per task across the network, not all of its copies.
    """
    order = [F.col("meta_hash").desc(), F.col("company_logo").desc_nulls_last()]
    order += [F.col(c).asc() for c in ("file_name", "line_no") if c in typed.columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return typed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# ---------------------------------------------------------------------------
# Raw JSON records (landed files and staging payloads)
# ---------------------------------------------------------------------------

def _text(rec: Column, key: str) -> Column:
    return F.try_variant_get(rec, f"$.{key}", "string")


def variant_is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def record_id(rec: Column) -> tuple[Column, Column]:
    """(id as bigint or NULL, reason when the id is missing or not an integer)."""
    raw = F.try_variant_get(rec, "$.id", "variant")
    kind = F.schema_of_variant(raw)
    as_int = F.try_variant_get(rec, "$.id", "bigint")
    text = F.try_variant_get(rec, "$.id", "string")
    ok = (
        (kind.rlike(INTEGER_VARIANT_TYPES) & as_int.isNotNull())
        | ((kind == "STRING") & text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
    )
    missing = raw.isNull() | kind.isin(*NULL_VARIANT_TYPES)
    reason = F.when(missing, F.lit("missing id")).when(~ok, F.lit("invalid id"))
    return F.when(ok, F.coalesce(as_int, text.try_cast("bigint"))), reason


def record_tags(rec: Column) -> Column:
    """An array keeps its elements as text; a bare scalar s becomes [s]; NULL stays NULL."""
    as_array = F.try_variant_get(rec, "$.tags", "array<string>")
    is_array = F.try_variant_get(rec, "$.tags", "array<variant>").isNotNull()
    scalar = _text(rec, "tags")
    return F.when(is_array, as_array).when(scalar.isNotNull(), F.array(scalar))


def type_records(records: DataFrame, carry: list[str], extra: dict[str, Column] | None = None) -> Validated:
    """Type parsed JSON records (column ``record`` of variant type, ``reason`` set when
    the record could not be parsed).  ``carry`` columns are passed through in front;
    ``extra`` adds further columns computed from the record (not part of any digest)."""
    rec = F.col("record")
    job_id, id_reason = record_id(rec)
    pub_text = _text(rec, "publication_date")
    pub = parse_feed_timestamp(pub_text)
    reason = F.coalesce(
        F.col("reason"),
        F.when(~variant_is_object(rec), F.lit("record is not an object")),
        id_reason,
        F.when(pub_text.isNotNull() & pub.isNull(), F.lit("unparseable publication_date")),
    )
    staged = records.select(
        *carry, F.col("position"),
        job_id.alias("job_id"), _text(rec, "title").alias("title"),
        _text(rec, "category").alias("category"), _text(rec, "job_type").alias("job_type"),
        _text(rec, "url").alias("url"), _text(rec, "company_name").alias("company"),
        _text(rec, "company_logo").alias("company_logo"), pub.alias("publication_date"),
        _text(rec, "candidate_required_location").alias("candidate_location"),
        _text(rec, "salary").alias("salary"), _text(rec, "description").alias("description"),
        record_tags(rec).alias("tags"),
        *[c.alias(n) for n, c in (extra or {}).items()],
        reason.alias("reason"),
    )
    valid = add_digests(staged.where(F.col("reason").isNull())).drop("reason")
    # A rejected record keeps its id only when the id itself was valid, so that it can
    # still count as listed (its posting is not tombstoned for a bad date alone).
    rejects = staged.where(F.col("reason").isNotNull()).select(
        *carry, "position", F.col("job_id").alias("id"), "reason")
    return Validated(valid, rejects)
