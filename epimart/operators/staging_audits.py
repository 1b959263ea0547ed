"""Data quality audits on the staging tables, used to diagnose a build before it runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    trunc,
    when,
)

from epimart.functions.bitsets import bit_mask, word_index
from epimart.functions.conversions import (
    is_digits,
    iso_date,
    padded_integer,
    unsigned_integer,
)
from epimart.functions.frames import first_matching_label, lookup
from epimart.functions.measures import null_to_zero, total
from epimart.operators.records import (
    DOSE_KINDS,
    UNKNOWN_SITE,
    filter_valid,
    has_known_site,
    with_case_keys,
    with_vaccination_keys,
)
from epimart.runtime import materialize_with_metrics

# Broadcast limit for the duplicate candidate bitmap: 16 bytes per word, so 80 MB before hashing.
_MAX_BROADCAST_WORDS = 5_000_000


def profile_columns(
    df: DataFrame, table_name: str, max_text_bytes: int = 256
) -> DataFrame:
    """Count rows, nulls and exact distinct values per column, plus empty and oversized strings.

    String and integer columns are profiled in separate column-pruned scans to avoid casting
    numbers to strings. An empty table still yields one row per column.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    integer_cols = [name for name in df.columns if name not in string_cols]
    string_stats = _value_counts(df, string_cols).select(
        "column_name",
        "count",
        isnotnull("value").cast("int").alias("n_values"),
        octet_length("value").alias("n_bytes"),
    )
    integer_stats = (
        _unpivot_columns(df, integer_cols)
        .groupBy("position", word_index(col("value")))
        .agg(count("*").alias("count"), bit_or(bit_mask(col("value"))).alias("word"))
        .select(
            _column_name(integer_cols),
            "count",
            null_to_zero(bit_count("word")).alias("n_values"),
        )
    )
    column_names = explode(lit(df.columns)).alias("column_name")
    stats = (
        df.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .unionByName(string_stats, allowMissingColumns=True)
        .unionByName(integer_stats, allowMissingColumns=True)
    )
    is_string = col("column_name").isin(string_cols)
    n_bytes = col("n_bytes")
    return stats.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        total("count").alias("n_rows"),
        total("count", where=col("n_values") == 0).alias("n_null"),
        total("n_values").alias("n_distinct"),
        when(is_string, total("count", where=n_bytes == 0)).alias("n_empty"),
        F.max(n_bytes).alias("max_bytes"),
        when(is_string, total("count", where=n_bytes > max_text_bytes)).alias(
            "n_too_long"
        ),
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per column. The columns must share a type."""
    counts = _unpivot_columns(df, columns).groupBy("position", "value").count()
    return counts.select(_column_name(columns), "value", "count")


def _unpivot_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot to one row per cell, using column ``position`` as a cheaper group key than name."""
    return df.select(posexplode(array(*columns)).alias("position", "value"))


def _column_name(columns: list[str]) -> Column:
    return lookup(dict(enumerate(columns)), col("position")).alias("column_name")


def summarize_conversions(
    case_records: DataFrame, vaccination_records: DataFrame
) -> DataFrame:
    """Summarize conversion outcomes for staged dates and district ids, with an example of each."""
    case_columns = ["meldedatumiso", "refdatumiso", "datenstandiso", "idlandkreis"]
    value_counts = _value_counts(case_records, case_columns).union(
        _value_counts(vaccination_records, ["impfdatum", "landkreisid_impfort"])
    )
    value = col("value")
    is_site = col("column_name") == "landkreisid_impfort"
    is_convertible = (
        when(is_site, unsigned_integer(value).isNotNull())
        .when(col("column_name") == "idlandkreis", padded_integer(value).isNotNull())
        .otherwise(iso_date(value).isNotNull())
    )
    outcomes = {
        "missing": value.isNull(),
        "unknown": is_site & (value == UNKNOWN_SITE),
        "to_null": is_site & ~is_digits(value),
        "ok": is_convertible,
    }
    return value_counts.groupBy(
        "column_name", first_matching_label(outcomes, "error").alias("outcome")
    ).agg(
        F.sum("count").alias("n_rows"),
        count(value).alias("n_values"),
        F.min(value).alias("example"),
    )


def reconcile_doses(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Reconcile staged rows and doses per month: counted in a known district, or why excluded."""
    is_tracked_kind = coalesce(col("impfschutz").isin(*DOSE_KINDS.values()), lit(False))
    grouped = records.groupBy(
        "impfdatum", "landkreisid_impfort", is_tracked_kind.alias("wanted_kind")
    )
    totals = grouped.agg(count("*").alias("n_rows"), F.sum("anzahl").alias("num_doses"))
    known_districts = districts.select("district_id", lit(True).alias("listed"))
    exclusion_rules = {
        "dropped": ~has_known_site(),
        "bad_row": isnotnull("reason"),
        "other_kind": ~col("wanted_kind"),
        "null_district": isnull("district_id"),
        "unlisted_district": isnull("listed"),
    }
    month = trunc("vaccination_date", "month").alias("month")
    return (
        with_vaccination_keys(totals)
        .join(known_districts, "district_id", "left")
        .groupBy(month, first_matching_label(exclusion_rules, "counted").alias("fate"))
        .agg(F.sum("n_rows").alias("n_rows"), total("num_doses").alias("num_doses"))
    )


def find_duplicate_records(
    records: DataFrame, max_words: int = _MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return one row per group of exact duplicates, with the number of overcounted cases.

    Duplicates share an ``objectid``, so a first pass over that column alone finds the candidates.
    If they fit the broadcast limit, only candidate records are shuffled; otherwise all records are.
    """
    object_id = null_to_zero("objectid")
    candidates, metrics = materialize_with_metrics(
        _build_duplicate_candidate_bitmap(records, object_id), words=count("*")
    )
    if metrics["words"] <= max_words:
        is_candidate = (word_index(object_id) == col("word_no")) & (
            bit_mask(object_id).bitwiseAND(col("word")) != 0
        )
        records = records.join(broadcast(candidates), is_candidate, "left_semi")
    record_counts = records.groupBy(records.columns).agg(count("*").alias("n_copies"))
    surplus_cases = col("anzahlfall") * (col("n_copies") - 1)
    return record_counts.filter(col("n_copies") > 1).select(
        "objectid",
        "meldedatumiso",
        "idlandkreis",
        "n_copies",
        surplus_cases.alias("surplus_cases"),
    )


def _build_duplicate_candidate_bitmap(
    records: DataFrame, object_id: Column
) -> DataFrame:
    """Build a bitmap (``word_no``, ``word``) holding a superset of the duplicated ids.

    Ids with an even record count cancel out in ``bit_xor``. If one duplicate of each accounts for
    all surplus records in a word, they are exactly its duplicated ids. Otherwise every id in the
    word is a candidate.
    """
    bitmap = records.groupBy(word_index(object_id).alias("word_no")).agg(
        count("*").alias("n_records"),
        bit_or(bit_mask(object_id)).alias("present"),
        bit_xor(bit_mask(object_id)).alias("odd"),
    )
    present_bits = col("present")
    even_bits = present_bits.bitwiseXOR(col("odd"))
    n_surplus = col("n_records") - bit_count(present_bits)
    candidate_bits = when(n_surplus == bit_count(even_bits), even_bits).otherwise(
        present_bits
    )
    return bitmap.filter(n_surplus > 0).select("word_no", candidate_bits.alias("word"))


def find_label_conflicts(records: DataFrame) -> DataFrame:
    """Count the records per district id whose label or state code is inconsistent with it."""
    is_wrong_state = col("idbundesland") != expr("district_id div 1000")
    label_counts = (
        filter_valid(with_case_keys(records))
        .dropna(subset="district_id")
        .groupBy("district_id", "landkreis")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_wrong_state).alias("wrong_state_rows"),
        )
    )
    labelled_rows = when(isnotnull("landkreis"), col("n_rows"))
    frequency_sort_key = when(
        isnotnull("landkreis"), struct(-col("n_rows"), "landkreis")
    )
    return label_counts.groupBy("district_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("landkreis").alias("n_labels"),
        min_by("landkreis", frequency_sort_key).alias("main_label"),
        null_to_zero(F.sum(labelled_rows) - F.max(labelled_rows)).alias(
            "other_label_rows"
        ),
        F.sum("wrong_state_rows").alias("wrong_state_rows"),
    )
