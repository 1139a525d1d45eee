"""Personal-data guard and governance tags.

Model inputs and briefings must not carry personal fields.  The guard walks
a schema, nested struct fields included, and reports every field whose own
name (case-insensitive) is on the deny-list; substrings do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Field names that mark personal or directly identifying data.
FORBIDDEN_FIELDS = (
    "customer_id", "customer_key", "customer_email", "email", "customer_name", "name",
    "first_name", "last_name", "address", "city", "phone", "ip_address", "order_id",
    "order_item_id", "tracking_number",
)


class PersonalDataError(ValueError):
    """Raised when a frame meant for models or briefings carries personal fields."""


def _walk(dtype: T.DataType, prefix: str):
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            yield field.name, path
            yield from _walk(field.dataType, path)
    elif isinstance(dtype, T.ArrayType):
        yield from _walk(dtype.elementType, prefix)
    elif isinstance(dtype, T.MapType):
        yield from _walk(dtype.valueType, prefix)


def personal_fields(schema: T.StructType, forbidden=FORBIDDEN_FIELDS) -> list[str]:
    """Dotted paths of fields whose own name is forbidden (case-insensitive, exact)."""
    deny = {f.lower() for f in forbidden}
    return [path for name, path in _walk(schema, "") if name.lower() in deny]


def assert_no_pii(df: DataFrame, forbidden=FORBIDDEN_FIELDS) -> DataFrame:
    """Return ``df`` unchanged, or raise when it carries a personal field."""
    found = personal_fields(df.schema, forbidden)
    if found:
        raise PersonalDataError(f"frame carries personal fields: {', '.join(found)}")
    return df


def pii_columns(spark: SparkSession, tables: dict[str, DataFrame], forbidden=FORBIDDEN_FIELDS) -> DataFrame:
    """(table_name, column_path) for every personal field of every table (schemas only)."""
    rows = [(name, path) for name, df in tables.items() for path in personal_fields(df.schema, forbidden)]
    return spark.createDataFrame(rows, "table_name string, column_path string")


# Governance vocabulary: classes C1 (public) to C4 (restricted); personal data is C3.
OWNER_ROLE = "data owner"
STEWARD_ROLE = "data steward"
# Retention in days: personal data 5 years, marketing events 3 years, other reference data 10 years.
RETENTION_PERSONAL = 1825
RETENTION_MARKETING = 1095
RETENTION_REFERENCE = 3650
# Column names that identify a person, and names that allow contacting one.
IDENTIFIER_FIELDS = ("customer_id", "tracking_number")
CONTACT_FIELDS = ("email", "first_name", "last_name", "phone", "address", "city", "ip_address",
                  "customer_email", "customer_name")
SURROGATE_PERSON_KEYS = ("customer_key",)


def column_tags(table: str, field: T.StructField) -> dict:
    """Governance tags of one column, from its name and type."""
    name = field.name.lower()
    if name in CONTACT_FIELDS:
        category, pii, cls = "contact", True, "C3"
    elif name in IDENTIFIER_FIELDS:
        category, pii, cls = "identifier", True, "C3"
    elif name in SURROGATE_PERSON_KEYS:
        category, pii, cls = "identifier", False, "C2"
    elif isinstance(field.dataType, T.DecimalType):
        category, pii, cls = "financial", False, "C2"
    else:
        category, pii, cls = "none", False, "C2"
    return {"description": f"{field.name} of {table}", "classification": cls, "pii": pii,
            "pii_category": category}


def table_tags(table: str, schema: T.StructType) -> dict:
    cols = [column_tags(table, f) for f in schema.fields]
    direct = any(c["pii_category"] == "contact" for c in cols)
    indirect = any(c["pii_category"] == "identifier" for c in cols)
    level = "direct" if direct else ("indirect" if indirect else "none")
    classification = max((c["classification"] for c in cols), default="C2")
    if classification == "C2" and indirect:
        classification = "C3"
    if level != "none":
        retention = RETENTION_MARKETING if "marketing" in table else RETENTION_PERSONAL
    else:
        retention = RETENTION_REFERENCE
    return {"classification": classification, "pii_level": level, "retention_days": retention,
            "owner_role": OWNER_ROLE, "steward_role": STEWARD_ROLE}


def annotate(df: DataFrame, table: str) -> DataFrame:
    """Attach governance tags to every column as field metadata.

    The metadata travels with the DataFrame's schema and is stored in the
    Parquet footer when the frame is written, so tags are queryable with the data.
    """
    t_tags = table_tags(table, df.schema)
    cols = {}
    for field in df.schema.fields:
        meta = dict(field.metadata)
        meta.update({"comment": column_tags(table, field)["description"],
                     "governance": {**column_tags(table, field), **t_tags, "table": table}})
        cols[field.name] = meta
    out = df
    for name, meta in cols.items():
        out = out.withMetadata(name, meta)
    return out


def governance_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) with the tags carried in the annotated schemas."""
    rows = []
    for table, df in tables.items():
        annotated = annotate(df, table)
        for field in annotated.schema.fields:
            g = field.metadata["governance"]
            rows.append((table, field.name, g["description"], g["classification"], g["pii"],
                         g["pii_category"], g["pii_level"], g["retention_days"], g["owner_role"],
                         g["steward_role"]))
    schema = ("table_name string, column_name string, description string, classification string, "
              "pii boolean, pii_category string, table_pii_level string, retention_days int, "
              "owner_role string, steward_role string")
    return spark.createDataFrame(rows, schema)
