"""Identity resolution and erasure jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.identity import emails, erasure, persons
from martwright.models.lines import read_sales
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose emails are equal or one edit apart, which the uniqueness checks miss."""
    return emails.find_near_duplicate_emails(
        read_table(spark, data_dir, "raw_customers")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by current or historical emails."""
    return emails.cluster_accounts_by_email(*_read_account_tables(spark, data_dir))


def customer_golden_records(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build one golden record per person and store the records with the account-to-person mapping."""
    return _store_persons(spark, data_dir, warehouse)[1]


def mart_revenue_by_person(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate orders and revenue per person, so that rankings reflect spend across all of a person's accounts."""
    person_mapping, golden_records = _store_persons(spark, data_dir, warehouse)
    return persons.build_person_mart(
        read_sales(spark, data_dir), person_mapping, golden_records
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Erase deleted accounts from the stored extracts, orders and order feed, loading these on the first run."""
    tables = erasure.AccountTables(Warehouse(spark, warehouse))
    if not tables.exists(erasure.EXTRACTS_TABLE):
        sources = zip(
            erasure.TABLES,
            ("customer_extracts", "raw_orders", "order_updates"),
            strict=True,
        )
        tables.load(
            {name: read_table(spark, data_dir, source) for name, source in sources}
        )
    return tables.erase(read_table(spark, data_dir, "raw_customers"))


def _read_account_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_customers"), read_table(
        spark, data_dir, "customer_extracts"
    )


def _store_persons(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> tuple[DataFrame, DataFrame]:
    layer = Warehouse(spark, warehouse).layer("identity")
    versions = persons.build_account_versions(*_read_account_tables(spark, data_dir))
    mapping_files = layer.write("person_of_account", persons.assign_persons(versions))
    golden_records = persons.build_golden_records(
        versions, layer.open("person_of_account", mapping_files)
    )
    layer.commit(
        {
            "person_of_account": mapping_files,
            "persons": layer.write("persons", golden_records),
        }
    )
    return layer.read("person_of_account"), layer.read("persons")
