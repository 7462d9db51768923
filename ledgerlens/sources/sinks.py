"""Report and prediction sinks: headed delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.sources.store import VersionedTable

# Text is kept as written: no trimming, and NULL differs from an empty text.
CSV_OPTIONS = {"header": "true", "sep": ",", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}


def write_report(df: DataFrame, root: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Save a result as headed delimited files that replace the previous run.

    The report is a versioned table: the new files become the current report
    in one commit, so readers never see a mix of two runs.  Returns the report
    read back with the result's schema.
    """
    options = CSV_OPTIONS | {"header": str(header).lower(), "sep": sep}
    table = VersionedTable(df.sparkSession, root)
    table.publish(df, fmt="csv", options=options)
    return table.read(schema=df.schema)


def read_report(spark, root: str, schema) -> DataFrame:
    """The current version of a report written by ``write_report``."""
    return VersionedTable(spark, root).read(schema=schema)


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """Save scored rows, without the feature vector, as headed CSV files.

    Fails if the folder already exists, so a run never mixes with another.
    """
    out = df.drop("features")
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(out.schema).options(**CSV_OPTIONS).csv(path)
