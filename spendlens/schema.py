"""Column names, stage labels and account labels of the expenditure ledger.

The stage and account labels below are the exact texts that appear in the
declarations; every comparison against them is exact (no trimming, case
folding or Unicode normalisation), so variants count as other values.
"""

from pyspark.sql import types as T

# Stages of the spending cycle, as labelled in the declarations.
COMMITTED = "Despesas Empenhadas"
LIQUIDATED = "Despesas Liquidadas"
PAID = "Despesas Pagas"
UNPROCESSED = "Inscrição de Restos a Pagar Não Processados"
PROCESSED = "Inscrição de Restos a Pagar Processados"

# Total lines that separate spending between bodies of the same government.
INTRA_BUDGET = "Despesas Intraorçamentárias"
EXCEPT_INTRA_BUDGET = "Despesas Exceto Intraorçamentárias"

# Prefix of every reporting-entity name, dropped for display.
ENTITY_PREFIX = "Prefeitura Municipal de "

# Account classes.
FUNCTION = "function"
SUBFUNCTION = "subfunction"
AGGREGATE = "aggregate"
UNKNOWN = "unknown"

MONEY = T.DecimalType(18, 2)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("account_type", T.StringType()),
        T.StructField("function_code", T.StringType()),
        T.StructField("function_name", T.StringType()),
        T.StructField("subfunction_name", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
# Looked up by function code, so never stored with the rows.
LABEL_COLUMNS = ["function_name", "subfunction_name"]

# Raw declaration rows, as extracted from the yearly CSV files.
EXPENSE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("year_folder", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("entity_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("entity_code", T.LongType()),
        T.StructField("institution", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
