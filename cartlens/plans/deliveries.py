"""Features of delivered purchases: from a saved feature model, or from the delivered log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import landing as L
from cartlens.operators.features import FeatureBuilder, FeatureModel
from cartlens.operators.sequences import ROW_ORDER
from cartlens.operators.splitting import temporal_split
from cartlens.plans import features, landing
from cartlens.plans.cleaning import TIME_ORDER, clean_log
from cartlens.schema import FEATURE_TABLE_COLUMNS, PURCHASE_COLUMNS, PURCHASE_SCHEMA
from cartlens.sources.csv import read_table_csv, write_table_csv
from cartlens.sources.tables import read_table
from cartlens.storage import fresh_path


def save_feature_model(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fits the feature model on the training part of the purchase log and saves it in a new folder."""
    FeatureBuilder().fit(temporal_split(clean_log(spark, base_dir), features.TRAIN_FRACTION).train).save(path)


def delivered_features(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """The features of all rows in accepted deliveries, from a saved model. The purchase log is not read."""
    kept, _ = L.clean_files(read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "landing_lines"))
    model = FeatureModel.load(spark, model_path)
    return model.transform(kept, order=[*ROW_ORDER, "file_name", "line_no"]).select("file_name", "line_no", *FEATURE_TABLE_COLUMNS)


def features_for_new_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits and saves the model, then loads it for the delivered rows."""
    path = fresh_path(spark, "feature-model")
    save_feature_model(spark, base_dir, path)
    return delivered_features(spark, base_dir, path)


def deliveries_to_feature_store(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """From delivered files to CSV feature tables by way of one CSV log.

    Under ``output``, each replacing an earlier run's: ``quarantine`` (lines of
    rejected files with the reason), ``log`` (the clean rows by time), ``train``
    and ``test``. The features are built from the written log alone."""
    root = (output or fresh_path(spark, "delivered-store")).rstrip("/")
    files, lines = read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "landing_lines")
    kept, verdicts = L.clean_files(files, lines)
    L.quarantined_lines(lines, verdicts).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_table_csv(kept.select(*PURCHASE_COLUMNS).orderBy(*TIME_ORDER), f"{root}/log")
    return features.store_features(read_table_csv(spark, f"{root}/log", PURCHASE_SCHEMA), root, csv=True)


# Reference SQL (DuckDB) of these jobs; used by the tests. The delivered rows take the place of
# the test split in the one, and of the purchase log in the other.
_NEW = features._feature_rows_sql("new")
FEATURES_FOR_NEW_DELIVERIES_SQL = (
    "WITH " + features._USER_FEATURES_CTE + ", " + landing._PARSED.strip().replace("split AS (", "fields AS (").replace("FROM split)", "FROM fields)")
    + ", new AS (SELECT * FROM kept)" + _NEW.replace("SELECT 'new' AS split, ", "SELECT file_name, line_no, ")
    .replace("s.quantity, s.price)", "s.quantity, s.price, file_name, line_no)").replace("\nSELECT tx.user_id", "\nSELECT tx.file_name, tx.line_no, tx.user_id"))
DELIVERIES_TO_FEATURE_STORE_SQL = (
    "WITH " + landing._PARSED + ", purchases AS (SELECT user_id, product_id, timestamp, quantity, price FROM kept) "
    + features.BUILD_FEATURE_STORE_SQL)
