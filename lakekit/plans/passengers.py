"""Passenger list (``passengers``) for the binary-classification notebook:
missing-value audit, reproducible split, one-hot encoding, a linear survival
model, fixed-weight scoring, confusion matrix, keyed item loads and row
multiplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.numbers import key_draw_sql
from lakekit.operators.aggregates import confusion_matrix, filled, format_share, missing, stack_columns
from lakekit.operators.encode import distinct_names, fit_vocabulary, indicator, train_test_split
from lakekit.operators.models import predict, save_model, train_linear_classifier
from lakekit.session import work_dir
from lakekit.sinks.keyvalue import FileKeyValueTable, to_items, write_keyed_batches
from lakekit.sources import read_table

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
CATEGORIES = {"sex": ["female", "male"], "embarked": ["C", "Q", "S"]}
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
# Fixed linear model for exact scoring: intercept and weights.
FIXED_INTERCEPT = 3.0
FIXED_WEIGHTS = {"female": 3.2, "pclass": -1.2, "age": -0.03, "fare": 0.002}


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after filling (numbers with 0, text with '0'); one pass."""
    df = passengers(spark, data_dir)
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(missing(c, f.dataType)).alias(f"{f.name}__before"))
        aggs.append(F.count_if(missing(filled(c, f.dataType, 0), f.dataType)).alias(f"{f.name}__after"))
    names = [f.name for f in df.schema.fields]
    exprs = [[f"`{n}__before`", f"`{n}__after`"] for n in names]
    return df.agg(*aggs).selectExpr(stack_columns(names, exprs, "column_name", ["null_count", "null_after_fill"]))


def passenger_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per passenger from a hash draw on its id (seed 42, share 0.8)."""
    return train_test_split(passengers(spark, data_dir).select("passenger_id"), "passenger_id", TRAIN_FRACTION, SPLIT_SEED)


def indicator_names(vocabulary: dict[str, list]) -> list[str]:
    """``<col>_<value>`` per vocabulary value, with a number where names differ only in case."""
    return distinct_names([f"{c}_{v}" for c, values in vocabulary.items() for v in values])


def encode_categories(df: DataFrame, vocabulary: dict[str, list]) -> DataFrame:
    """0/1 column per vocabulary value (:func:`indicator_names`); NULL or unseen values give 0."""
    hits = [indicator(c, v) for c, values in vocabulary.items() for v in values]
    return df.select("*", *[hit.alias(name) for name, hit in zip(indicator_names(vocabulary), hits)])


def fitted_vocabulary(df: DataFrame) -> dict[str, list]:
    """Category vocabulary fitted on the training part only, after the expected categories."""
    train = train_test_split(df, "passenger_id", TRAIN_FRACTION, SPLIT_SEED).filter(F.col("part") == "train")
    seen = fit_vocabulary(train, list(CATEGORIES))
    return {c: [*known, *(v for v in seen[c] if v is not None and v not in known)] for c, known in CATEGORIES.items()}


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """sex_female, sex_male, embarked_C, embarked_Q, embarked_S per passenger."""
    df = passengers(spark, data_dir)
    encoded = encode_categories(df, fitted_vocabulary(df))
    return encoded.select("passenger_id", *[f"{c}_{v}" for c, values in CATEGORIES.items() for v in values])


def model_features(vocabulary: dict[str, list]) -> list[str]:
    return NUMERIC_FEATURES + indicator_names(vocabulary)


def passenger_survival_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic survival model trained on the training part; predictions for the test part.

    Missing values are audited and filled first; the test part's confusion
    matrix (counts and shares) is written beside the model.
    """
    df = passengers(spark, data_dir)
    vocabulary = fitted_vocabulary(df)
    features = model_features(vocabulary)
    filled = df.fillna(0, subset=NUMERIC_FEATURES)
    rows = train_test_split(encode_categories(filled, vocabulary), "passenger_id", TRAIN_FRACTION, SPLIT_SEED)
    rows = rows.select("passenger_id", "survived", "part", *[F.col(c).cast("double") for c in features])
    model = train_linear_classifier(rows.filter(F.col("part") == "train"), "survived", features)
    out = work_dir(spark, "passenger_model")
    save_model(model, f"{out}/model")
    scored = predict(model, rows.filter(F.col("part") == "test")).select("passenger_id", "survived", "score", "predicted")
    confusion_matrix(scored, "survived", "predicted").write.parquet(f"{out}/confusion_matrix")
    return scored


def fixed_linear_score(df: DataFrame) -> DataFrame:
    """Score with the fixed model: z = intercept + sum(weight * value); NULL age or fare counts as 0."""
    z = (
        F.lit(FIXED_INTERCEPT)
        + F.lit(FIXED_WEIGHTS["female"]) * F.when(F.col("sex") == "female", 1.0).otherwise(0.0)
        + F.lit(FIXED_WEIGHTS["pclass"]) * F.col("pclass")
        + F.lit(FIXED_WEIGHTS["age"]) * F.coalesce("age", F.lit(0.0))
        + F.lit(FIXED_WEIGHTS["fare"]) * F.coalesce("fare", F.lit(0.0))
    )
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return df.select("passenger_id", score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int")
    )


def passenger_fixed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_linear_score(passengers(spark, data_dir))


def confusion_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of 'predict survival for women' against the label, with formatted shares."""
    df = passengers(spark, data_dir).select(
        "survived", F.when(F.col("sex") == "female", 1).otherwise(0).alias("prediction")
    )
    cm = confusion_matrix(df, "survived", "prediction")
    return cm.withColumn("share_text", format_share(F.col("share")))


def passenger_item_load(spark: SparkSession, data_dir: str, batch_size: int = 20) -> DataFrame:
    """Load passengers as key-value items in batches of at most 20, after emptying the target.

    Returns the items as stored; the count after the load is checked against
    the input.
    """
    table = FileKeyValueTable(work_dir(spark, "passenger_items"))
    table.truncate()
    items = to_items(passengers(spark, data_dir), "passenger_id")
    write_keyed_batches(items, table.writer(), batch_size=batch_size)
    stored = table.read(spark)
    expected = items.count()
    got = stored.count()
    if got != expected:
        raise RuntimeError(f"item load incomplete: {got} of {expected} items stored")
    return stored


def multiply_rows(df: DataFrame, key: str, doublings: int) -> DataFrame:
    """2^doublings copies of every row with ``copy_no`` and a fresh unique ``row_id``.

    A generator (``explode(sequence)``) makes the copies inside each task; no
    join is needed.  ``row_id = key * 2^doublings + copy_no``.
    """
    copies = 2**doublings
    out = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy_no"))
    return out.withColumn("row_id", F.col(key) * F.lit(copies) + F.col("copy_no"))


def passenger_multiply_rows(spark: SparkSession, data_dir: str, doublings: int = 3) -> DataFrame:
    df = passengers(spark, data_dir).select("passenger_id", "name", "fare")
    return multiply_rows(df, "passenger_id", doublings).select(
        "row_id", F.col("copy_no").cast("int"), "passenger_id", "name", "fare"
    )


# ---------------------------------------------------------------- DuckDB statements of the results

_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
_DOUBLES = {"age", "fare"}

PASSENGER_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}) AS null_count, "
    f"CAST(0 AS BIGINT) AS null_after_fill FROM passengers"
    for c in _COLUMNS
)

PASSENGER_TRAIN_TEST_SPLIT_SQL = f"""
SELECT passenger_id, CASE WHEN {key_draw_sql('passenger_id', SPLIT_SEED)} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS part
FROM passengers
"""

PASSENGER_ONE_HOT_SQL = """
SELECT passenger_id, CAST(coalesce(sex = 'female', false) AS INTEGER) AS sex_female,
       CAST(coalesce(sex = 'male', false) AS INTEGER) AS sex_male,
       CAST(coalesce(embarked = 'C', false) AS INTEGER) AS embarked_C,
       CAST(coalesce(embarked = 'Q', false) AS INTEGER) AS embarked_Q,
       CAST(coalesce(embarked = 'S', false) AS INTEGER) AS embarked_S
FROM passengers
"""

PASSENGER_FIXED_SCORING_SQL = f"""
SELECT passenger_id, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM (SELECT passenger_id, 1.0 / (1.0 + exp(-({FIXED_INTERCEPT} + {FIXED_WEIGHTS['female']} * CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END
      + ({FIXED_WEIGHTS['pclass']}) * pclass + ({FIXED_WEIGHTS['age']}) * coalesce(age, 0.0) + {FIXED_WEIGHTS['fare']} * coalesce(fare, 0.0)))) AS score
      FROM passengers)
"""

CONFUSION_MATRIX_REPORT_SQL = """
WITH p AS (SELECT survived AS actual, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS predicted FROM passengers),
cells AS (SELECT * FROM (VALUES ('TN', 0, 0), ('FP', 0, 1), ('FN', 1, 0), ('TP', 1, 1)) t(cell, actual, predicted)),
tot AS (SELECT count(*) AS total FROM p)
SELECT c.cell, c.actual, c.predicted, count(p.actual) AS n, count(p.actual) / tot.total AS share,
       printf('%.2f', round(CAST(count(p.actual) AS DECIMAL(38, 10)) * 100 / tot.total, 2)) || '%' AS share_text
FROM cells c CROSS JOIN tot LEFT JOIN p ON p.actual = c.actual AND p.predicted = c.predicted
GROUP BY c.cell, c.actual, c.predicted, tot.total
"""

PASSENGER_MULTIPLY_ROWS_SQL = """
SELECT passenger_id * 8 + copy_no AS row_id, CAST(copy_no AS INTEGER) AS copy_no, passenger_id, name, fare
FROM passengers, range(8) t(copy_no)
"""
