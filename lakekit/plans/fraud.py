"""Fraud features, feature groups, boosted-tree training and online scoring.

Inputs are ``card_tx`` (transactions, label ``is_fraud``) and
``card_identity`` (device and identity attributes for some transactions).

Preparation follows the fraud notebook: doubles rounded to 5 decimals (halves
to even on the scaled value), NULL numbers filled with 0, NULL text with '0',
card brand (card4) and card type (card6) one-hot encoded with every category
kept.  Model input is one shared, ordered list of 17 features used by
training, the feature lines and scoring alike.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.numbers import exact_sum, exact_sum_sql, key_draw_sql, plain_number_text, round_half_even
from lakekit.operators.encode import fit_vocabulary, one_hot, train_test_split
from lakekit.operators.features import FeatureStore, feature_definitions
from lakekit.operators.models import load_model, predict, save_model, train_boosted_classifier
from lakekit.operators.drift import distribution_drift
from lakekit.operators.velocity import recent_activity
from lakekit.session import work_dir
from lakekit.sinks.files import write_training_csv
from lakekit.sources import read_table

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
BOOST_ROUNDS = 50
# Ingest instant used by the standard feature-ingest job.
DEFAULT_INGEST_AT = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)

# The 17 model features, in model-input order (shared by training and scoring).
FRAUD_FEATURES = [
    "transactiondt",
    "transactionamt",
    "card1",
    "card2",
    "card3",
    "card5",
    "card_type_credit",
    "card_type_debit",
    "card_bank_american_express",
    "card_bank_discover",
    "card_bank_mastercard",
    "card_bank_visa",
    "id_01",
    "id_02",
    "id_03",
    "id_04",
    "id_05",
]
IDENTITY_FEATURES = ["id_01", "id_02", "id_03", "id_04", "id_05"]
TX_FEATURES = [f for f in FRAUD_FEATURES if f not in IDENTITY_FEATURES]
INDICATORS = [f for f in TX_FEATURES if f.startswith("card_type_") or f.startswith("card_bank_")]
ONE_HOT_PREFIXES = {"card6": "card_type", "card4": "card_bank"}
# Category values behind the model's indicator features.
MODEL_VOCABULARY = {"card6": ["credit", "debit"], "card4": ["american express", "discover", "mastercard", "visa"]}


def _fill_number(c: str, dtype: T.DataType):
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(round_half_even(c, 5), F.lit(0.0))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype))
    return F.coalesce(F.col(c), F.lit("0"))


def prepare_transactions(card_tx: DataFrame, vocabulary: dict | None = None) -> DataFrame:
    """Rounded, filled and one-hot encoded transaction records.

    Renames the notebook's way (isfraud, transactiondt, transactionamt).  The
    vocabulary (distinct card6 and card4 values) is fitted when not given; the
    model's categories come first in it, so their indicators always exist.
    Indicators are computed on the raw values, so NULL maps to ``_0``.
    """
    if vocabulary is None:
        vocabulary = fit_vocabulary(card_tx, list(ONE_HOT_PREFIXES))
    vocabulary = {c: [*known, *(v for v in vocabulary[c] if v not in known)] for c, known in MODEL_VOCABULARY.items()}
    encoded = one_hot(card_tx, vocabulary, ONE_HOT_PREFIXES)
    renamed = {"is_fraud": "isfraud", "transaction_dt": "transactiondt", "transaction_amt": "transactionamt"}
    types = dict((f.name, f.dataType) for f in card_tx.schema.fields)
    cols = []
    for c in card_tx.columns:
        expr = F.col(c) if c == "transaction_id" else _fill_number(c, types[c])
        cols.append(expr.alias(renamed.get(c, c)))
    extra = [c for c in encoded.columns if c not in card_tx.columns]
    quoted = ["`" + c.replace("`", "``") + "`" for c in extra]
    return encoded.select(*cols, *quoted)


def prepare_identity(card_identity: DataFrame) -> DataFrame:
    """Identity records with doubles rounded and every NULL filled."""
    types = dict((f.name, f.dataType) for f in card_identity.schema.fields)
    return card_identity.select(
        *[F.col(c) if c == "transaction_id" else _fill_number(c, types[c]).alias(c) for c in card_identity.columns]
    )


def training_rows(tx_prepared: DataFrame, id_prepared: DataFrame) -> DataFrame:
    """Every transaction left-joined to its identity row: label, then the 17 features.

    Identity features are NULL when a transaction has no identity row.
    """
    ids = id_prepared.select("transaction_id", *IDENTITY_FEATURES)
    return tx_prepared.select("transaction_id", "isfraud", *TX_FEATURES).join(ids, "transaction_id", "left").select(
        "transaction_id", "isfraud", *FRAUD_FEATURES
    )


def model_input(rows: DataFrame) -> DataFrame:
    """Training rows with the missing identity features filled with 0 (the model takes no NULLs)."""
    return rows.fillna(0.0, subset=IDENTITY_FEATURES)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the model's indicators are needed here, so no vocabulary pass over the data.
    tx = prepare_transactions(read_table(spark, data_dir, "card_tx"), MODEL_VOCABULARY)
    ident = prepare_identity(read_table(spark, data_dir, "card_identity"))
    return training_rows(tx, ident)


# ---------------------------------------------------------------- jobs


def fraud_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared transaction features; the category vocabulary is saved for scoring."""
    card_tx = read_table(spark, data_dir, "card_tx")
    vocabulary = fit_vocabulary(card_tx, list(ONE_HOT_PREFIXES))
    rows = [(col, v) for col, values in vocabulary.items() for v in values]
    spark.createDataFrame(rows, "column string, value string").coalesce(1).write.json(
        work_dir(spark, "fraud_vocabulary")
    )
    prepared = prepare_transactions(card_tx, vocabulary)
    return prepared.select("transaction_id", "isfraud", *TX_FEATURES)


def _group_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tx = prepare_transactions(read_table(spark, data_dir, "card_tx"))
    return tx, prepare_identity(read_table(spark, data_dir, "card_identity"))


def fraud_feature_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names and types of the 'transactions' and 'identity' groups."""
    tx, ident = _group_frames(spark, data_dir)
    rows = [("transactions", n, t) for n, t in feature_definitions(tx)]
    rows += [("identity", n, t) for n, t in feature_definitions(ident)]
    return spark.createDataFrame(rows, "feature_group string, feature_name string, feature_type string")


def ingest_groups(spark: SparkSession, data_dir: str, store: FeatureStore, at: datetime) -> DataFrame:
    tx, ident = _group_frames(spark, data_dir)
    a = store.ingest("transactions", tx, "transaction_id", at)
    b = store.ingest("identity", ident, "transaction_id", at)
    return a.unionByName(b)


def fraud_feature_ingest(spark: SparkSession, data_dir: str, at: datetime = DEFAULT_INGEST_AT) -> DataFrame:
    """Ingest prepared transactions and identities into their feature groups at instant ``at``."""
    store = FeatureStore(spark, work_dir(spark, "feature_store"))
    return ingest_groups(spark, data_dir, store, at)


def fraud_feature_drift(spark: SparkSession, data_dir: str, seconds: int = 30 * 86_400) -> DataFrame:
    """How far each model input has moved since the first period, to decide when to train again.

    Transactions without a time belong to no period and are left out.
    """
    card_tx = read_table(spark, data_dir, "card_tx").filter("transaction_dt IS NOT NULL")
    period = lambda c: F.floor(F.col(c) / seconds)
    ident = prepare_identity(read_table(spark, data_dir, "card_identity"))
    rows = training_rows(prepare_transactions(card_tx, MODEL_VOCABULARY), ident)
    inputs = [f for f in FRAUD_FEATURES if f != "transactiondt"]
    rows = rows.select(period("transactiondt").alias("period"), *[F.col(f).cast("double").alias(f) for f in inputs])
    return distribution_drift(rows.unpivot("period", inputs, "feature", "value"), card_tx.agg(F.min(period("transaction_dt"))).scalar())


def fraud_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table; also written as headerless CSV (label first, then the 17 features)."""
    rows = _training_rows(spark, data_dir)
    write_training_csv(rows, work_dir(spark, "fraud_training_csv"), "isfraud", FRAUD_FEATURES)
    return rows


def feature_line(cols: list[str]):
    """Comma-joined plain-number text of the columns; NULL gives an empty field."""
    return F.concat_ws(",", *[F.coalesce(plain_number_text(c), F.lit("")) for c in cols])


def fraud_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's 17 features as one comma-separated line."""
    rows = _training_rows(spark, data_dir)
    return rows.select("transaction_id", feature_line(FRAUD_FEATURES).alias("line"))


def fraud_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per transaction from a hash draw on its id (seed 42, share 0.8)."""
    tx = read_table(spark, data_dir, "card_tx").select("transaction_id")
    return train_test_split(tx, "transaction_id", TRAIN_FRACTION, SPLIT_SEED)


def train_fraud_model(spark: SparkSession, data_dir: str, model_path: str):
    """Train the boosted-tree model on the training part and save it; returns (model, test rows)."""
    rows = train_test_split(model_input(_training_rows(spark, data_dir)), "transaction_id", TRAIN_FRACTION, SPLIT_SEED)
    train = rows.filter(F.col("part") == "train").drop("part")
    model = train_boosted_classifier(train, "isfraud", FRAUD_FEATURES, rounds=BOOST_ROUNDS)
    save_model(model, model_path)
    return model, rows.filter(F.col("part") == "test").drop("part")


def fraud_boosted_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training part (50 rounds, logistic loss) and score the held-out part."""
    model, test = train_fraud_model(spark, data_dir, work_dir(spark, "fraud_model"))
    scored = predict(model, test)
    return scored.select("transaction_id", "isfraud", "score")


def score_ids(store: FeatureStore, model, ids: DataFrame) -> DataFrame:
    """Score requested ids from the current records of both feature groups.

    A missing identity record gives 0 features; an id without a transaction
    record gets a NULL score.
    """
    wanted = ids.select("transaction_id").distinct()
    tx = store.current("transactions", "transaction_id", wanted).select("transaction_id", *TX_FEATURES)
    ident = store.current("identity", "transaction_id", wanted).select("transaction_id", *IDENTITY_FEATURES)
    feats = model_input(tx.join(ident, "transaction_id", "left"))
    scored = predict(model, feats).select("transaction_id", "score")
    return ids.select("transaction_id").join(scored, "transaction_id", "left")


def fraud_online_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both groups, train and save the model, then score every transaction id."""
    store = FeatureStore(spark, work_dir(spark, "feature_store"))
    ingest_groups(spark, data_dir, store, DEFAULT_INGEST_AT)
    model_path = work_dir(spark, "fraud_model")
    train_fraud_model(spark, data_dir, model_path)
    ids = read_table(spark, data_dir, "card_tx").select("transaction_id")
    return score_ids(store, load_model(model_path), ids)


def fraud_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds, fraud rate and amount per product code."""
    tx = read_table(spark, data_dir, "card_tx")
    agg = tx.groupBy("product_cd").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        exact_sum("transaction_amt").alias("total_amt"),
    )
    return agg.select(
        "product_cd", "transactions", "frauds", (F.col("frauds") / F.col("transactions")).alias("fraud_rate"), "total_amt"
    )


def card_identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and frauds per (product code, device type, has identity row)."""
    tx = read_table(spark, data_dir, "card_tx").select("transaction_id", "product_cd", "is_fraud")
    ident = read_table(spark, data_dir, "card_identity").select(
        "transaction_id", "device_type", F.lit(True).alias("_present")
    )
    joined = tx.join(ident, "transaction_id", "left").withColumn("has_identity", F.col("_present").isNotNull())
    return joined.groupBy("product_cd", "device_type", "has_identity").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds")
    )


# ---------------------------------------------------------------- DuckDB statements of the results


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card in the 24 hours before: number and amount of transactions, and seconds since the last one."""
    recent = recent_activity(read_table(spark, data_dir, "card_tx"), "transaction_id", "card1", "transaction_dt", "transaction_amt", 86_400)
    return recent.toDF("transaction_id", "n_24h", "amt_24h", "seconds_since_last")


CARD_VELOCITY_FEATURES_SQL = """
SELECT transaction_id, count(*) OVER day AS n_24h, coalesce(sum(CAST(transaction_amt AS DECIMAL(30, 6))) OVER day, 0)::DOUBLE AS amt_24h,
       transaction_dt - max(transaction_dt) OVER (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_last
FROM card_tx WINDOW day AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""


def _r5(c: str) -> str:
    return f"coalesce(round_even({c} * 100000, 0) / 100000, 0.0)"


_TX_PREP = f"""
SELECT transaction_id, is_fraud AS isfraud, coalesce(transaction_dt, 0) AS transactiondt,
       {_r5('transaction_amt')} AS transactionamt, {_r5('card1')} AS card1, {_r5('card2')} AS card2,
       {_r5('card3')} AS card3, {_r5('card5')} AS card5,
       CAST(coalesce(card6 = 'credit', false) AS INTEGER) AS card_type_credit,
       CAST(coalesce(card6 = 'debit', false) AS INTEGER) AS card_type_debit,
       CAST(coalesce(card4 = 'american express', false) AS INTEGER) AS card_bank_american_express,
       CAST(coalesce(card4 = 'discover', false) AS INTEGER) AS card_bank_discover,
       CAST(coalesce(card4 = 'mastercard', false) AS INTEGER) AS card_bank_mastercard,
       CAST(coalesce(card4 = 'visa', false) AS INTEGER) AS card_bank_visa
FROM card_tx
"""

FRAUD_FEATURE_PREP_SQL = _TX_PREP

def _r5_identity(c: str) -> str:
    # NULL when the transaction has no identity row; rounded and filled otherwise.
    return f"CASE WHEN i.present IS NULL THEN NULL ELSE {_r5('i.' + c)} END AS {c}"


FRAUD_TRAINING_SET_SQL = f"""
SELECT t.*, {', '.join(_r5_identity(c) for c in IDENTITY_FEATURES)}
FROM ({_TX_PREP}) t LEFT JOIN (SELECT *, 1 AS present FROM card_identity) i USING (transaction_id)
"""

FRAUD_TRAIN_TEST_SPLIT_SQL = f"""
SELECT transaction_id, CASE WHEN {key_draw_sql('transaction_id', SPLIT_SEED)} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS part
FROM card_tx
"""

FRAUD_RATE_BY_PRODUCT_SQL = f"""
SELECT product_cd, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate, {exact_sum_sql('transaction_amt')} AS total_amt
FROM card_tx GROUP BY product_cd
"""

CARD_IDENTITY_COVERAGE_SQL = """
SELECT t.product_cd, i.device_type, i.transaction_id IS NOT NULL AS has_identity,
       count(*) AS transactions, count(*) FILTER (WHERE t.is_fraud = 1) AS frauds
FROM card_tx t LEFT JOIN card_identity i ON t.transaction_id = i.transaction_id
GROUP BY 1, 2, 3
"""

_TX_DEFS = [
    ("transaction_id", "Integral"), ("isfraud", "Integral"), ("transactiondt", "Integral"),
    ("transactionamt", "Fractional"), ("product_cd", "String"), ("card1", "Fractional"),
    ("card2", "Fractional"), ("card3", "Fractional"), ("card4", "String"), ("card5", "Fractional"),
    ("card6", "String"), ("addr1", "Fractional"), ("dist1", "Fractional"), ("p_emaildomain", "String"),
    ("event_time", "Fractional"),
]
_ID_DEFS = [
    ("transaction_id", "Integral"), ("id_01", "Fractional"), ("id_02", "Fractional"), ("id_03", "Fractional"),
    ("id_04", "Fractional"), ("id_05", "Fractional"), ("device_type", "String"), ("device_info", "String"),
    ("event_time", "Fractional"),
]


def _values(group: str, defs) -> str:
    return ", ".join(f"('{group}', '{n}', '{t}')" for n, t in defs)


FRAUD_FEATURE_DEFINITIONS_SQL = f"""
SELECT * FROM (VALUES {_values('transactions', _TX_DEFS)}, {_values('identity', _ID_DEFS)})
  t(feature_group, feature_name, feature_type)
UNION
SELECT DISTINCT 'transactions', 'card_type_' || replace(coalesce(card6, '0'), ' ', '_'), 'Integral' FROM card_tx
UNION
SELECT DISTINCT 'transactions', 'card_bank_' || replace(coalesce(card4, '0'), ' ', '_'), 'Integral' FROM card_tx
"""

_AT_SECONDS = DEFAULT_INGEST_AT.timestamp()
FRAUD_FEATURE_INGEST_SQL = f"""
SELECT 'transactions' AS feature_group, transaction_id, CAST({_AT_SECONDS} AS DOUBLE) AS event_time,
       DATE '{DEFAULT_INGEST_AT.date().isoformat()}' AS event_date FROM card_tx WHERE transaction_id IS NOT NULL
UNION ALL
SELECT 'identity', transaction_id, CAST({_AT_SECONDS} AS DOUBLE), DATE '{DEFAULT_INGEST_AT.date().isoformat()}'
FROM card_identity WHERE transaction_id IS NOT NULL
"""

FRAUD_FEATURE_DRIFT_SQL = f"""
WITH t AS (
    SELECT CAST(floor(transactiondt / 2592000) AS BIGINT) AS period, * EXCLUDE (transaction_id, isfraud, transactiondt)
    FROM ({FRAUD_TRAINING_SET_SQL.strip().rstrip(";")})
), v AS (
    SELECT period, feature, x
    FROM (SELECT period, CAST(COLUMNS(* EXCLUDE (period)) AS DOUBLE) FROM t)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (period))))
), pairs AS (
    SELECT feature, period, x, 0 AS b, count(x) AS p FROM v WHERE period > (SELECT min(period) FROM t) GROUP BY ALL
    UNION ALL
    SELECT v.feature, later.period, x, count(x), 0
    FROM v JOIN (SELECT DISTINCT period FROM t WHERE period > (SELECT min(period) FROM t)) later ON v.period < later.period
    WHERE v.period = (SELECT min(period) FROM t) GROUP BY ALL
), steps AS (
    SELECT feature, period, x, sum(b) AS b, sum(p) AS p FROM pairs GROUP BY ALL
), sums AS (
    SELECT feature, period, sum(b) OVER w AS b, sum(p) OVER w AS p,
           sum(b) OVER (PARTITION BY feature, period) AS nb, sum(p) OVER (PARTITION BY feature, period) AS np
    FROM steps WINDOW w AS (PARTITION BY feature, period ORDER BY x NULLS FIRST)
)
SELECT feature, period, CAST(nb AS BIGINT) AS n_baseline, CAST(np AS BIGINT) AS n_period,
       max(abs(b / nullif(nb, 0) - p / nullif(np, 0))) AS drift
FROM sums GROUP BY ALL
"""
