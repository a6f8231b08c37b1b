"""Customer history (type-2 slowly changing dimension) and the customer marts.

Each full customer extract is compared with the open versions of the history:
a new key opens a version, a change in a tracked column closes the open
version and opens a new one at the same instant, and keys missing from an
extract stay as they are. One step is one full outer join of the open
versions with the extract on the customer key; closed versions pass through
without a shuffle.

``history_step_as_written`` reproduces the legacy two-statement procedure
(insert rows that match no history row under plain equality, then close
every differing row of a matching key), NULL handling included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import left_lookup, small_side
from shelfwise.sources.raw import CUSTOMER_COLUMNS

KEY = "c_customer_sk"

# Columns whose change opens a new version in the model-style snapshot.
SNAPSHOT_TRACKED = ("c_first_name", "c_last_name", "c_email_address", "c_current_addr_sk")

# Every non-key business column: the script-style history tracks them all.
ALL_TRACKED = tuple(c for c in CUSTOMER_COLUMNS if c != KEY)

HISTORY_COLUMNS = (*CUSTOMER_COLUMNS, "start_date", "end_date")

# String-like columns in the procedure's change test: they differ only when
# both sides are non-NULL and unequal. The other numbers compare with NULL as 0.
_AS_WRITTEN_STRINGLIKE = ("c_customer_id", "c_salutation", "c_first_name", "c_last_name",
                          "c_preferred_cust_flag", "c_login", "c_birth_country",
                          "c_email_address", "c_current_addr_sk")

PROFILE_COLUMNS = ("customer_natural_key", "first_name", "last_name", "birth_country", "login",
                   "email_address", "city", "state", "country", "gender", "education_status",
                   "marital_status", "purchase_estimate", "buy_potential", "upper_bound",
                   "start_date", "deactivate_date", "active_status")

MART_COLUMNS = ("customer_surrogate_key", *PROFILE_COLUMNS, "seq")

WIDE_LOOKUP_COLUMNS = (
    "ca_address_id", "ca_street_number", "ca_street_name", "ca_suite_number", "ca_city",
    "ca_county", "ca_state", "ca_zip", "ca_country", "ca_gmt_offset", "ca_location_type",
    "cd_gender", "cd_marital_status", "cd_education_status", "cd_purchase_estimate",
    "cd_credit_rating", "cd_dep_count", "cd_dep_employed_count", "cd_dep_college_count",
    "hd_income_band_sk", "hd_buy_potential", "hd_dep_count", "hd_vehicle_count",
    "ib_lower_bound", "ib_upper_bound",
)
WIDE_COLUMNS = (*CUSTOMER_COLUMNS, *WIDE_LOOKUP_COLUMNS, "start_date", "end_date")


def empty_history(extracts: DataFrame) -> DataFrame:
    """A history with no rows and the history schema."""
    return (extracts.select(*CUSTOMER_COLUMNS)
            .withColumn("start_date", F.lit(None).cast("timestamp_ntz"))
            .withColumn("end_date", F.lit(None).cast("timestamp_ntz"))
            .limit(0))


def extract_batch(extracts: DataFrame, extracted_at) -> DataFrame:
    """One extract with identical repeated rows counted once (one row per key)."""
    return (extracts.where(F.col("_extracted_at") == F.lit(extracted_at))
            .select(*CUSTOMER_COLUMNS).dropDuplicates([KEY]))


def _differs(a: str, b: str, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def open_version_step(open_versions: DataFrame, batch: DataFrame, valid_from: Column,
                      tracked: Sequence[str] = SNAPSHOT_TRACKED) -> DataFrame:
    """Apply one extract to the open versions only.

    Returns the rows this step produces with a ``state`` column: ``open`` for
    the versions open afterwards and ``closed`` for the versions it closed.
    Closed versions from earlier steps are never read or rewritten.
    """
    h = open_versions.alias("h")
    e = batch.alias("e")
    j = h.join(e, F.col(f"h.{KEY}") == F.col(f"e.{KEY}"), "full_outer")
    has_h = F.col(f"h.{KEY}").isNotNull()
    has_e = F.col(f"e.{KEY}").isNotNull()
    changed = has_h & has_e & _differs("h", "e", tracked)
    old = F.when(has_h, F.struct(
        *[F.col(f"h.{c}").alias(c) for c in CUSTOMER_COLUMNS],
        F.col("h.start_date").alias("start_date"),
        F.when(changed, valid_from).otherwise(F.lit(None).cast("timestamp_ntz")).alias("end_date"),
        F.when(changed, F.lit("closed")).otherwise(F.lit("open")).alias("state")))
    new = F.when(has_e & (~has_h | changed), F.struct(
        *[F.col(f"e.{c}").alias(c) for c in CUSTOMER_COLUMNS],
        valid_from.alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit("open").alias("state")))
    return (j.select(F.explode(F.array(old, new)).alias("v"))
            .where(F.col("v").isNotNull()).select("v.*"))


def history_step(history: DataFrame, batch: DataFrame, valid_from: Column,
                 tracked: Sequence[str] = SNAPSHOT_TRACKED) -> DataFrame:
    """Apply one extract to the whole history (null-safe, open versions only).

    ``valid_from`` is a TIMESTAMP_NTZ literal: the instant versions open and close.
    """
    closed_h = history.where(F.col("end_date").isNotNull())
    step = open_version_step(current_versions(history), batch, valid_from, tracked)
    return closed_h.select(*HISTORY_COLUMNS).unionByName(step.select(*HISTORY_COLUMNS))


def insert_versions(history: DataFrame, batch: DataFrame, valid_from: Column) -> DataFrame:
    """Add every extract row that equals no history row on all 18 columns, open from ``valid_from``.

    Plain equality, as the legacy procedure: a row holding a NULL never
    matches and is inserted again on every run.
    """
    h, e = history.alias("h"), batch.alias("e")
    same = None
    for c in CUSTOMER_COLUMNS:
        cond = F.col(f"h.{c}") == F.col(f"e.{c}")
        same = cond if same is None else same & cond
    inserted = (e.join(h, same, "left_anti")
                .withColumn("start_date", valid_from)
                .withColumn("end_date", F.lit(None).cast("timestamp_ntz")))
    return history.select(*HISTORY_COLUMNS).unionByName(inserted.select(*HISTORY_COLUMNS))


def expire_versions(history: DataFrame, batch: DataFrame, valid_until: Column) -> DataFrame:
    """Close every history row (open or closed) of a key in ``batch`` that differs from it.

    The legacy comparison: strings and the address key differ only when
    both sides are non-NULL and unequal; other numbers compare with NULL as 0.
    """
    h, e = history.alias("h"), batch.alias("e")
    differs = F.lit(False)
    for c in ALL_TRACKED:
        a, b = F.col(f"h.{c}"), F.col(f"e.{c}")
        if c in _AS_WRITTEN_STRINGLIKE:
            d = a.isNotNull() & b.isNotNull() & (a != b)
        else:
            d = F.coalesce(a, F.lit(0)) != F.coalesce(b, F.lit(0))
        differs = differs | d
    j = h.join(e, F.col(f"h.{KEY}") == F.col(f"e.{KEY}"), "left")
    close = F.col(f"e.{KEY}").isNotNull() & differs
    return j.select(*[F.col(f"h.{c}").alias(c) for c in CUSTOMER_COLUMNS],
                    F.col("h.start_date").alias("start_date"),
                    F.when(close, valid_until).otherwise(F.col("h.end_date")).alias("end_date"))


def history_step_as_written(history: DataFrame, batch: DataFrame, valid_from: Column) -> DataFrame:
    """The legacy procedure: insert unmatched rows, then close differing rows of matched keys."""
    return expire_versions(insert_versions(history, batch, valid_from), batch, valid_from)


def versions_from_extracts(extracts: DataFrame, tracked: Sequence[str] = SNAPSHOT_TRACKED) -> DataFrame:
    """The whole snapshot history in one pass, without replaying extracts.

    Because every version holds the tracked values of the last extract that
    contained its key, a version starts wherever a key's tracked values
    differ from its previous appearance, and ends where the next one starts.
    Groups are one key's extracts, so no group grows with the data. Used to
    cross-check the replayed history.
    """
    rows = extracts.select(*CUSTOMER_COLUMNS, "_extracted_at").dropDuplicates([KEY, "_extracted_at"])
    w = Window.partitionBy(KEY).orderBy("_extracted_at")
    prev_differs = F.lit(False)
    for c in tracked:
        prev_differs = prev_differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (rows.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_opens", F.col("_first") | prev_differs)
              .where("_opens"))
    return (starts.withColumn("start_date", F.col("_extracted_at"))
            .withColumn("end_date", F.lead("_extracted_at").over(w))
            .select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------- lookups and marts

def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only (no end date)."""
    return history.where(F.col("end_date").isNull())


def latest_versions(history: DataFrame) -> DataFrame:
    """Each customer's version with the latest start, open or closed."""
    w = Window.partitionBy(KEY).orderBy(F.col("start_date").desc())
    return history.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def customer_wide(history: DataFrame, address: DataFrame, demo: DataFrame, household: DataFrame,
                  income: DataFrame) -> DataFrame:
    """Every history version joined to today's four lookups (45 columns).

    ``household`` and ``income`` are of fixed size: joined with each other, they are broadcast after a
    count. Address and demographics grow and are left to Spark.
    """
    hh = small_side(household.join(income.select("ib_income_band_sk", "ib_lower_bound", "ib_upper_bound"),
                                   household["hd_income_band_sk"] == income["ib_income_band_sk"], "left"))
    j = left_lookup(history, address, "c_current_addr_sk", "ca_address_sk", KEY)
    j = left_lookup(j, demo, "c_current_cdemo_sk", "cd_demo_sk", KEY)
    j = j.join(hh, j["c_current_hdemo_sk"] == hh["hd_demo_sk"], "left")
    return j.select(*WIDE_COLUMNS)


def customer_profile(history: DataFrame, address: DataFrame, demo: DataFrame, household: DataFrame,
                     income: DataFrame, as_written: bool = False) -> DataFrame:
    """Newest version per customer, joined to the lookups and renamed to 18 columns.

    ``as_written=True`` looks households up by the demographics key of the
    matched demographics row, as the legacy model did.
    """
    v = latest_versions(history)
    hh = small_side(household.join(income.select("ib_income_band_sk", "ib_upper_bound"),
                                   household["hd_income_band_sk"] == income["ib_income_band_sk"], "left"))
    j = left_lookup(v, address, "c_current_addr_sk", "ca_address_sk", KEY)
    j = left_lookup(j, demo, "c_current_cdemo_sk", "cd_demo_sk", KEY)
    hh_key = j["cd_demo_sk"] if as_written else j["c_current_hdemo_sk"]
    j = j.join(hh, hh_key == hh["hd_demo_sk"], "left")
    return j.select(
        F.col(KEY).alias("customer_natural_key"),
        F.col("c_first_name").alias("first_name"),
        F.col("c_last_name").alias("last_name"),
        F.col("c_birth_country").alias("birth_country"),
        F.col("c_login").alias("login"),
        F.col("c_email_address").alias("email_address"),
        F.col("ca_city").alias("city"),
        F.col("ca_state").alias("state"),
        F.col("ca_country").alias("country"),
        F.col("cd_gender").alias("gender"),
        F.col("cd_education_status").alias("education_status"),
        F.col("cd_marital_status").alias("marital_status"),
        F.col("cd_purchase_estimate").alias("purchase_estimate"),
        F.col("hd_buy_potential").alias("buy_potential"),
        F.col("ib_upper_bound").alias("upper_bound"),
        F.col("start_date"),
        F.col("end_date").alias("deactivate_date"),
        F.col("end_date").isNull().alias("active_status"),
    )


# Text that stands in for a NULL part of a surrogate key, so that NULL and ''
# hash differently and keys built elsewhere with the same rule still match.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', NULL written as ``SURROGATE_NULL``."""
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]))


def customer_mart(profile: DataFrame) -> DataFrame:
    """Active profiles numbered per customer and start day, with a hashed surrogate key."""
    w = Window.partitionBy("customer_natural_key", F.to_date("start_date")).orderBy("start_date")
    active = profile.where(F.col("active_status")).withColumn("seq", F.row_number().over(w))
    key = surrogate_key(F.col("customer_natural_key"),
                        F.date_format("start_date", "yyyy-MM-dd"), F.col("seq"))
    return active.withColumn("customer_surrogate_key", key).select(*MART_COLUMNS)


def change_counts(extracts: DataFrame, tracked: Sequence[str] = SNAPSHOT_TRACKED) -> DataFrame:
    """Per extract: customers, and new, vanished, changed and unchanged ones against the previous.

    Extracts are numbered on the small table of distinct extract times; each
    key's row is then matched with its row in the previous extract by an
    equi-join on (key, extract number).
    """
    times = extracts.select(F.col("_extracted_at").alias("extracted_at")).distinct()
    numbered = small_side(times.withColumn("n", F.row_number().over(Window.orderBy("extracted_at"))))
    rows = (extracts.select(KEY, *tracked, F.col("_extracted_at").alias("extracted_at"))
            .dropDuplicates([KEY, "extracted_at"])
            .join(numbered, "extracted_at"))
    cur = rows.alias("c")
    prev = rows.withColumn("n", F.col("n") + 1).alias("p")
    j = cur.join(prev, (F.col(f"c.{KEY}") == F.col(f"p.{KEY}")) & (F.col("c.n") == F.col("p.n")),
                 "full_outer")
    n = F.coalesce(F.col("c.n"), F.col("p.n"))
    in_c, in_p = F.col(f"c.{KEY}").isNotNull(), F.col(f"p.{KEY}").isNotNull()
    changed = in_c & in_p & _differs("c", "p", tracked)
    per_n = (j.select(n.alias("n"), in_c.alias("in_c"), in_p.alias("in_p"), changed.alias("chg"))
             .groupBy("n")
             .agg(F.count_if("in_c").alias("customers"),
                  F.count_if(F.col("in_c") & ~F.col("in_p")).alias("new_customers"),
                  F.count_if(~F.col("in_c") & F.col("in_p")).alias("gone_customers"),
                  F.count_if("chg").alias("changed_customers"),
                  F.count_if(F.col("in_c") & F.col("in_p") & ~F.col("chg")).alias("unchanged_customers")))
    out = numbered.join(per_n, "n", "left")
    return out.select(
        "extracted_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("customers", "new_customers", "gone_customers", "changed_customers",
                    "unchanged_customers")])


def versions_per_key(history: DataFrame, times: Sequence) -> DataFrame:
    """After each extract, how many customers have how many versions so far.

    One pass over the history: a customer's nth version moves them from n - 1 to n versions when it starts. These
    moves are summed by time, and the sums up to each extract are the distribution after it. ``times`` are those of the extracts.
    """
    nth = F.row_number().over(Window.partitionBy(KEY).orderBy("start_date"))
    moves = history.select("start_date", nth.alias("n")).groupBy("start_date", "n").agg(F.count("*").alias("moved"))
    listed = F.array(*(F.lit(t.isoformat(sep=" ")) for t in times)).cast("array<timestamp_ntz>")
    steps = moves.select("start_date", F.explode(F.array(
        F.struct(F.col("n").alias("versions"), F.col("moved").alias("change")),
        F.struct((F.col("n") - 1).alias("versions"), (-F.col("moved")).alias("change")))).alias("s")).where("s.versions > 0")
    later = steps.select(F.explode(F.filter(listed, lambda t: t >= F.col("start_date"))).alias("extracted_at"), "s.versions", "s.change")
    return (later.groupBy("extracted_at", F.col("versions").cast("bigint").alias("versions"))
            .agg(F.sum("change").cast("bigint").alias("customers")).where("customers > 0"))


def scd2_all_columns(history: DataFrame, batch: DataFrame, valid_from: Column,
                     as_written: bool = False) -> DataFrame:
    """One extract applied to a history versioned on every column.

    By default null-safe and limited to open versions; ``as_written`` runs the
    legacy insert-then-close procedure instead.
    """
    if as_written:
        return history_step_as_written(history, batch, valid_from)
    return history_step(history, batch, valid_from, ALL_TRACKED)
