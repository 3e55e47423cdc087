"""Parse raw search hits and deduplicate them to one observation per repository and run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.fingerprint import fingerprint
from starwake.operators.reduce import get_first_per_key, get_last_per_key
from starwake.sources.schemas import QUARANTINE, REPOSITORY_COLUMNS

# Payload fields to parse; all others are skipped without being decoded.
PAYLOAD_FIELDS = {
    "id": "BIGINT",
    "name": "STRING",
    "description": "STRING",
    "language": "STRING",
    "stargazers_count": "BIGINT",
}
HIT_COLUMNS = ("run_ts", "seq", "search_query", *REPOSITORY_COLUMNS)
OBSERVATION_KEY = ("run_ts", "repo_id")

_SEAL, _FLAWED = "_seal", "_flawed"
_JSON_SPACE = " \t\r\n"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FLAWED,
}


def decode_payloads(raw: DataFrame, **extra_fields: str) -> DataFrame:
    """Parse payloads into typed repository columns and a rejection reason (null for valid rows).

    `extra_fields` maps additional payload fields to their DDL types; each is added as a column.
    """
    fields = {**PAYLOAD_FIELDS, **extra_fields, _SEAL: "STRING", _FLAWED: "STRING"}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    hit = F.from_json(_payload_with_sentinel(F.col("_hash")), schema, _STRICT_JSON)
    # Use a generator to parse once; in a projection, each pushed-down filter would parse again.
    hashed = raw.withColumn("_hash", F.xxhash64("payload").cast("string"))
    parsed = hashed.select("*", F.inline(F.array(hit)))

    # Type mismatches and malformed JSON are both flagged as corrupt records. Re-parse only those
    # few rows, without a schema, to distinguish the two.
    is_well_formed = F.col(_FLAWED).isNull() | F.try_parse_json("payload").isNotNull()
    is_object = (F.col(_SEAL) == F.col("_hash")) & is_well_formed
    reason = (
        F.when(is_object, F.when(F.col("id").isNull(), "no_id"))
        .when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(F.translate("payload", _JSON_SPACE, "") == "{}", "no_id")
        .otherwise("not_object")
    )
    return parsed.select(
        *raw.columns,
        F.when(is_object, F.col("id")).alias("repo_id"),
        "name",
        "description",
        "language",
        F.col("stargazers_count").alias("stars"),
        *extra_fields,
        reason.alias("reason"),
    )


def _payload_with_sentinel(sentinel: Column) -> Column:
    """Insert a sentinel field before the payload's trailing brace, or return null if it has none.

    from_json ignores content after the first JSON value, so it only parses the sentinel if that
    value spans the whole payload. The sentinel is the payload's hash, so a payload cannot spoof it.
    """
    payload = F.col("payload")
    trimmed = F.rtrim(payload, F.lit(_JSON_SPACE))

    def drop_last_byte(text: Column) -> Column:
        return F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
            "string"
        )

    json_prefix = F.when(payload.endswith("}"), drop_last_byte(payload)).when(
        trimmed.endswith("}"), drop_last_byte(trimmed)
    )
    return F.concat(json_prefix, F.lit(f',"{_SEAL}":"'), sentinel, F.lit('"}'))


def is_valid() -> Column:
    """Return a predicate that is true for decoded rows with a repository id."""
    return F.col("repo_id").isNotNull()


def valid_hits(raw: DataFrame) -> DataFrame:
    """Return valid hits as typed rows. Redelivered duplicates are kept to avoid a shuffle."""
    return decode_payloads(raw).filter(is_valid()).select(*HIT_COLUMNS)


def deduplicate_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered duplicates. Only the hit key and `columns` are shuffled and returned."""
    return hits.select("run_ts", "seq", *columns).distinct()


def rejected_hits(raw: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with their rejection reason."""
    return select_rejects(decode_payloads(raw)).distinct()


def extract_observations(hits: DataFrame) -> DataFrame:
    """Keep the first hit per repository and run, across all searches."""
    return get_first_per_key(hits, OBSERVATION_KEY, "seq")


def observations_with_hit_counts(hits: DataFrame) -> DataFrame:
    """Return fingerprinted observations with their distinct hit counts.

    Full rows are shuffled only for the retained hits; counting uses just the key columns.
    """
    keys = deduplicate_hits(hits, "repo_id")
    counts = keys.groupBy(*OBSERVATION_KEY).agg(F.count("*").alias("hits"))
    observations = extract_observations(hits).withColumn("fingerprint", fingerprint())
    return observations.join(counts, list(OBSERVATION_KEY))


def recency_sort_key() -> Column:
    """Return a sort key that is greatest for the first hit of the latest run."""
    return F.struct("run_ts", F.bitwise_not("seq"))


def get_latest_observations(hits: DataFrame) -> DataFrame:
    """Return each repository's observation from the latest run in which it appears."""
    return get_last_per_key(hits, ["repo_id"], recency_sort_key())


def validate_and_deduplicate(raw: DataFrame) -> DataFrame:
    """Reduce raw rows to observations and distinct rejects, with one parse and one shuffle.

    Jobs that need both materialize the result and split it with `select_observations` and
    `select_rejects`.
    """
    decoded = decode_payloads(raw).select(
        *HIT_COLUMNS,
        "reason",
        F.when(~is_valid(), F.col("payload")).alias("payload"),
        F.when(~is_valid(), F.col("seq")).alias("_reject"),
    )
    # The aggregation sorts by key, so stored output keeps rejects together and is clustered by run.
    return get_first_per_key(decoded, ["_reject", *OBSERVATION_KEY], "seq").drop(
        "_reject"
    )


def select_observations(validated: DataFrame) -> DataFrame:
    """Select the observations from the validation output."""
    return validated.filter(is_valid()).select(*HIT_COLUMNS)


def select_rejects(validated: DataFrame) -> DataFrame:
    """Select the rejected rows from the validation output, in the quarantine table schema."""
    return validated.filter(~is_valid()).select(*QUARANTINE.columns)


def to_staging_schema(observations: DataFrame) -> DataFrame:
    """Convert observations to the staging table schema."""
    return observations.select(
        *REPOSITORY_COLUMNS,
        fingerprint().alias("fingerprint"),
        F.col("run_ts").alias("loaded_at"),
    )
