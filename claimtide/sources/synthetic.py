"""Synthetic claims with injected fraud, for demos, load tests, and work that must not access patient data.

Every value is derived from a hash of a seed and the claim. Any task can therefore generate any claim, task retries
produce identical rows, and the fraudulent providers can be identified later.
"""

import secrets
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import SECONDS_PER_DAY, utc_date
from claimtide.runtime.literals import create_literal_df

# Procedures billed by synthetic claims: CPT code, description, and minimum and maximum legitimate price.
PROCEDURES = (
    ("99213", "Office visit, established patient", 100, 250),
    ("99214", "Office visit, moderate complexity", 150, 350),
    ("70450", "CT scan, head", 800, 1500),
    ("80053", "Comprehensive metabolic panel", 30, 90),
    ("36415", "Blood draw", 10, 30),
    ("99283", "ER visit, moderate severity", 400, 900),
)

# A fraudulent provider inflates this fraction of its claims, each by a factor in this range.
INFLATED_SHARE = 0.15
INFLATION_FACTORS = (4, 6)


@dataclass(frozen=True)
class PopulationConfig:
    """Size, date range and seed of a fully synthetic dataset."""

    claims: int = 50_000
    providers: int = 40
    fraud_providers: int = 2
    patients: int = 2_000
    first_day: date = date(2026, 1, 1)
    days: int = 90
    seed: int = 42


def procedure_catalog(spark: SparkSession) -> DataFrame:
    """Build the procedure price catalog that matches :func:`generate_claims`."""
    return create_literal_df(
        spark,
        [dict(zip(schemas.PROCEDURE.names, row)) for row in PROCEDURES],
        schemas.PROCEDURE,
    )


def generate_claims(
    spark: SparkSession, population: PopulationConfig = PopulationConfig()
) -> DataFrame:
    """Generate raw claims distributed uniformly over a population, each with an ``is_inflated`` label."""

    def sample_index(salt: str, num_choices: int) -> Column:
        return F.floor(
            _deterministic_uniform(population.seed, salt, "claim") * num_choices
        ).cast("int")

    procedure = sample_index("procedure", len(PROCEDURES))
    provider = sample_index("provider", population.providers)
    visits_df = (
        spark.range(population.claims)
        .toDF("claim")
        .withColumns(
            {
                "provider": provider,
                "is_fraudulent": provider < population.fraud_providers,
                "patient": sample_index("patient", population.patients),
                "day": F.date_add(
                    F.lit(population.first_day), sample_index("day", population.days)
                ),
                **{
                    name: F.lit(list(values))[procedure]
                    for name, values in zip(schemas.PROCEDURE.names, zip(*PROCEDURES))
                },
            }
        )
    )
    return _build_raw_claims(visits_df, population.seed)


def generate_claims_like(
    silver_df: DataFrame,
    catalog_df: DataFrame,
    secret: str | None = None,
    fraud_share: float = PopulationConfig.fraud_providers / PopulationConfig.providers,
    patients_per_provider: int = PopulationConfig.patients
    // PopulationConfig.providers,
) -> DataFrame:
    """Generate one synthetic raw claim, with an ``is_inflated`` label, per dated claim for a catalog procedure.

    Only the provider, procedure and date combinations are preserved, so providers keep the real skew in volume and
    specialty that a uniform population lacks. Patients, amounts and times of day are synthetic. All values derive
    from SHA-256 hashes of the real IDs salted with ``secret``. By default the secret is random and discarded, so IDs
    can't be recomputed. Pass one only when two synthetic datasets must match, and protect it like the source data.
    """
    secret = secret or secrets.token_hex(32)
    hashed_ids = {
        entity: F.sha2(F.concat_ws(":", F.lit(secret), f"{entity}_id"), 256)
        for entity in ("claim", "provider")
    }
    claims_df = (
        silver_df.dropna(subset=["submitted_at"])
        .join(catalog_df, "procedure_code")
        .withColumns(hashed_ids)
    )
    seed = PopulationConfig.seed
    patient = F.floor(
        _deterministic_uniform(seed, "patient", "claim") * patients_per_provider
    )
    visits_df = claims_df.select(
        "claim",
        "provider",
        (_deterministic_uniform(seed, "fraud", "provider") < fraud_share).alias(
            "is_fraudulent"
        ),
        F.concat_ws(":", "provider", patient).alias("patient"),
        utc_date("submitted_at").alias("day"),
        *[catalog_df[name] for name in schemas.PROCEDURE.names],
    )
    return _build_raw_claims(visits_df, seed)


def _build_raw_claims(visits_df: DataFrame, seed: int) -> DataFrame:
    """Build raw claims from visits with claim, patient, provider, day, ``is_fraudulent`` and procedure catalog columns."""

    def sample_uniform(salt: str, low: Column | float, high: Column | float) -> Column:
        return low + (high - low) * _deterministic_uniform(seed, salt, "claim")

    def build_id(entity: str) -> Column:
        digest = F.md5(F.concat_ws(":", F.lit(seed), F.lit(entity), entity))
        return F.regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        ).alias(f"{entity}_id")

    is_inflated = F.col("is_fraudulent") & (
        sample_uniform("inflated", 0, 1) < INFLATED_SHARE
    )
    price = sample_uniform("price", F.col("min_price"), F.col("max_price"))
    amount = F.when(
        is_inflated, price * sample_uniform("factor", *INFLATION_FACTORS)
    ).otherwise(price)
    second_of_day = F.floor(sample_uniform("time", 0, SECONDS_PER_DAY))
    submitted_at = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(
        secs=second_of_day
    )
    return visits_df.select(
        build_id("claim"),
        build_id("patient"),
        build_id("provider"),
        "procedure_code",
        "procedure_desc",
        F.round(amount, 2).alias("billed_amount"),
        F.replace(submitted_at.cast("string"), F.lit(" "), F.lit("T")).alias(
            "submitted_at"
        ),
        is_inflated.alias("is_inflated"),
    )


def _deterministic_uniform(seed: int, salt: str, key_col: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, the salt, and the value of ``key_col``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key_col), 11) / 2**53
    )
