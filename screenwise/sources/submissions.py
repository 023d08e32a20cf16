"""Submitted request bodies: parsing and the mapping of source field names to columns.

Bodies are JSON objects with the source's PascalCase field names.  They are
parsed once into ``map<string,string>``, which keeps the difference between an
absent key and an explicit null and leaves each value as text, so that every
column is cast by name with ``try_cast`` and failures become rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_TYPE = "map<string,string>"

# Source field name -> (column, Spark type), per target table.
ENVELOPE_FIELDS = {
    "UserId": ("user_id", "bigint"),
    "PostedOn": ("posted_on", "timestamp_ntz"),
    "UpdatedOn": ("updated_on", "timestamp_ntz"),
    "Pinned": ("pinned", "boolean"),
    "Status": ("status", "boolean"),
    "Deleted": ("deleted", "boolean"),
}
FACT_BASE_FIELDS = {
    "ClientId": ("client_id", "bigint"),
    "GenderId": ("gender_id", "bigint"),
    "CategoryId": ("category_id", "bigint"),
    "StationId": ("station_id", "bigint"),
    **ENVELOPE_FIELDS,
}
VISIT_MEASURES = {
    "Age": ("age", "smallint"),
    "Weight": ("weight", "decimal(18,4)"),
    "Height": ("height", "decimal(18,4)"),
    "BMIValue": ("bmi_value", "decimal(18,4)"),
    "BMIINTValueId": ("bmi_id", "bigint"),
    "Waist": ("waist", "decimal(18,4)"),
    "Hip": ("hip", "decimal(18,4)"),
    "WHRatio": ("wh_ratio", "decimal(18,4)"),
    "Systolic": ("systolic", "smallint"),
    "Diastolic": ("diastolic", "smallint"),
    "BPINTValueId": ("bp_id", "bigint"),
    "RBSValue": ("rbs_value", "decimal(18,4)"),
    "RBSINTValueId": ("rbs_id", "bigint"),
}
VISIT_FLAGS = {
    "BMD": ("bmd", "boolean"),
    "CancerSCN": ("cancer_scn", "boolean"),
    "DentalSCN": ("dental_scn", "boolean"),
    "ECG": ("ecg", "boolean"),
    "EyeSCN": ("eye_scn", "boolean"),
    "FBS": ("fbs", "boolean"),
    "HBA1C": ("hba1c", "boolean"),
    "HepatitisBC": ("hepatitis_bc", "boolean"),
    "Lipid": ("lipid", "boolean"),
    "Microalbumin": ("microalbumin", "boolean"),
    "NutritionCounselling": ("nutrition_counselling", "boolean"),
    "PSA": ("psa", "boolean"),
}
LAB_MEASURES = {
    "FBSValue": ("fbs_value", "decimal(18,4)"),
    "FBSINTValueId": ("fbs_id", "bigint"),
    "HBA1CValue": ("hba1c_value", "decimal(18,4)"),
    "HBA1CINTValueId": ("hba1c_id", "bigint"),
    "LipidId": ("lipid_id", "bigint"),
    "MicroalbuminValue": ("microalbumin_value", "decimal(18,4)"),
    "MicroalbuminINTValueId": ("microalbumin_id", "bigint"),
    "BMDValue": ("bmd_value", "decimal(18,4)"),
    "BMDINTValueId": ("bmd_id", "bigint"),
    "PSAValue": ("psa_value", "decimal(18,4)"),
    "PSAINTValueId": ("psa_id", "bigint"),
    "HepatitisBValueId": ("hepatitis_b_id", "bigint"),
    "HepatitisCValueId": ("hepatitis_c_id", "bigint"),
}
ONCOLOGY_MEASURES = {
    "BreastExamId": ("breast_exam_id", "bigint"),
    "PAPSmearId": ("pap_smear_id", "bigint"),
    "ViaVilliId": ("via_villi_id", "bigint"),
}
PERSON_FIELDS = {
    "IDNumber": ("id_number", "string"),
    "FullName": ("full_name", "string"),
    "FirstName": ("first_name", "string"),
    "LastName": ("last_name", "string"),
    "PhoneNumber": ("phone_number", "string"),
    "GenderId": ("gender_id", "bigint"),
    "CategoryId": ("category_id", "bigint"),
    "StationId": ("station_id", "bigint"),
    "DateOfBirth": ("date_of_birth", "date"),
    **ENVELOPE_FIELDS,
}

# Fields a patch may name, per fact table.
PATCH_FIELDS = {
    "visits": {**FACT_BASE_FIELDS, **VISIT_MEASURES, **VISIT_FLAGS},
    "lab_findings": {**FACT_BASE_FIELDS, **LAB_MEASURES},
    "oncology_findings": {**FACT_BASE_FIELDS, **ONCOLOGY_MEASURES},
}
# Keys a patch carries that never change a row.
PATCH_IGNORED_KEYS = ("Id", "ClientId")

# Submission kinds that address a fact table, and the audit wording of each.
PATCH_KINDS = {"visit_patch": "visits", "lab_patch": "lab_findings",
               "oncology_patch": "oncology_findings"}
AUDIT_ENTITY = {"persons": "Clients", "visits": "Tallies", "lab_findings": "Findings",
                "oncology_findings": "Oncologies"}


def with_bodies(subs: DataFrame) -> DataFrame:
    """``subs`` with every body parsed into ``m`` (null when not a JSON object).

    Jobs that read bodies in many steps store this once; ``parsed`` then uses it.
    """
    # In an array before a mark: a body with anything after its object, be it a bracket, does
    # not leave exactly these two.
    listed = F.concat(F.lit("["), F.col("body"), F.lit(',{"end":"1"}]'))
    marked = (F.size("m") == 2) & (F.to_json(F.get("m", F.lit(1))) == '{"end":"1"}')
    return (subs.withColumn("m", F.from_json(listed, f"array<{BODY_TYPE}>"))
            .withColumn("m", F.when(marked, F.get("m", F.lit(0)))))


def parsed(subs: DataFrame, kinds) -> DataFrame:
    """Submissions of ``kinds`` with their body as ``m`` (see ``with_bodies``)."""
    if isinstance(kinds, str):
        kinds = (kinds,)
    subs = subs.where(F.col("kind").isin(*kinds))
    return subs if "m" in subs.columns else with_bodies(subs)


def field(name: str) -> Column:
    """The body's text for a field (null when absent or null)."""
    return F.col("m").getItem(name)


def present(name: str) -> Column:
    """Whether the body names the field at all (an explicit null counts)."""
    return F.coalesce(F.map_contains_key("m", name), F.lit(False))


def filled(name: str) -> Column:
    """The field is present, not null and not empty."""
    return F.coalesce(field(name) != "", F.lit(False))


def whole_number(c: Column) -> Column:
    """Text that is a whole number, as bigint (null otherwise)."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def cast_text(c: Column, spark_type: str) -> Column:
    """Cast a JSON value's text to ``spark_type``; null when it does not cast."""
    if spark_type in ("smallint", "int", "bigint"):
        exact = c.try_cast(spark_type)
        return F.coalesce(exact, c.try_cast("decimal(38,4)").try_cast(spark_type))
    if spark_type == "boolean":
        return F.when(F.lower(c).isin("true", "1"), F.lit(True)).when(
            F.lower(c).isin("false", "0"), F.lit(False))
    return c.try_cast(spark_type)


def bad_value(c: Column, spark_type: str) -> Column:
    """A present, non-null value that does not cast."""
    return c.isNotNull() & cast_text(c, spark_type).isNull()


NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def not_numeric(c: Column) -> Column:
    """A present, non-null value that is not a number (numeric text is fine, NaN is not)."""
    return c.isNotNull() & ~c.rlike(NUMBER)


# Columns of a submitted request as received.
SUBMISSION_SCHEMA = ("seq bigint, received_at timestamp_ntz, kind string, user_id bigint, "
                     "target_id bigint, ip_address string, user_agent string, body string")


def _lines(spark, path: str, schema: str):
    return (spark.read.schema(f"{schema}, _line string").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_line").json(path))


def read_records(spark, path: str, schema: str = SUBMISSION_SCHEMA):
    """Read request records (JSON lines) into a submissions table with an explicit schema.

    Each line is one request; ``body`` holds the request body as JSON text
    (an object in the line is kept as its JSON text), so bodies are parsed
    later, column by column, with rejects.  Lines that are no record are in
    ``malformed_records``.
    """
    return _lines(spark, path, schema).where("_line IS NULL").drop("_line")


def malformed_records(spark, path: str, schema: str = SUBMISSION_SCHEMA):
    """The lines that ``read_records`` cannot read, as ``line`` and ``reason``, with what ``seq`` they have."""
    return _lines(spark, path, schema).where("_line IS NOT NULL").select(
        "seq", F.col("_line").alias("line"), F.lit("bad_line").alias("reason"))
