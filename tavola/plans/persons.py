"""People in the operational data: conforming, rule checks and directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import blank_to_null, email_ok
from tavola.operators.validation import failed_rules
from tavola.sources.tables import Tables

PERSON_COLUMNS = ["pers_id", "last_name", "first_name", "middle_names", "gender", "email",
                  "ptype", "birthdate"]


def conform_persons(persons: DataFrame) -> DataFrame:
    """Stored form of person rows: gender defaults to I, type to C, blank middle names to NULL."""
    def code(c: str, default: str) -> Column:
        v = F.upper(F.trim(F.col(c)))
        return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)

    return persons.select(
        "pers_id", "last_name", "first_name", blank_to_null("middle_names").alias("middle_names"),
        code("gender", "I").alias("gender"), "email", code("ptype", "C").alias("ptype"),
        "birthdate")


def person_rules() -> list[tuple[str, Column]]:
    """The person rules as (name, passes) pairs; a NULL outcome passes."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return [
        ("not_null", present("last_name") & present("first_name") & present("email")
         & present("ptype")),
        ("length", (F.length("last_name") <= 50) & (F.length("first_name") <= 50)
         & (F.length("middle_names") <= 150) & (F.length("email") <= 150)),
        ("gender", F.upper("gender").isin("I", "M", "F")),
        ("ptype", F.upper("ptype").isin("E", "C")),
        ("email", email_ok("email")),
    ]


def check_person_rows(persons: DataFrame) -> DataFrame:
    """Persons breaking at least one rule, with the broken rules in rule order."""
    return (persons.select("pers_id", failed_rules(person_rules()).alias("failed"))
            .filter(F.size("failed") > 0))


def employee_directory(persons: DataFrame, details: DataFrame) -> DataFrame:
    """Persons of type exactly 'E' with their employment details."""
    p = persons.filter(F.col("ptype") == "E").select(
        "pers_id", "last_name", "first_name", "middle_names", "gender", "email", "birthdate")
    d = details.select(F.col("emp_id").alias("pers_id"), "manager_id", "job_id", "job_title",
                       "social_sec_num", "warnings", "salary")
    return p.join(d, "pers_id")


def customer_directory(persons: DataFrame) -> DataFrame:
    """Persons of type exactly 'C'."""
    return persons.filter(F.col("ptype") == "C").select(
        "pers_id", "last_name", "first_name", "middle_names", "gender", "email", "birthdate")


def conform_persons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_persons(Tables(spark, data_dir).persons)


def check_person_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_person_rows(Tables(spark, data_dir).persons)


def employee_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return employee_directory(t.persons, t.employee_details)


def customer_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_directory(Tables(spark, data_dir).persons)


CONFORM_PERSONS_SQL = """
SELECT pers_id, last_name, first_name,
       CASE WHEN trim(middle_names) = '' THEN NULL ELSE middle_names END AS middle_names,
       CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'I' ELSE upper(trim(gender)) END AS gender,
       email,
       CASE WHEN ptype IS NULL OR trim(ptype) = '' THEN 'C' ELSE upper(trim(ptype)) END AS ptype,
       birthdate
FROM persons
"""

CHECK_PERSON_ROWS_SQL = """
WITH r AS (
  SELECT pers_id, list_filter([
    CASE WHEN NOT (last_name IS NOT NULL AND last_name <> '' AND first_name IS NOT NULL
                   AND first_name <> '' AND email IS NOT NULL AND email <> ''
                   AND ptype IS NOT NULL AND ptype <> '') THEN 'not_null' END,
    CASE WHEN NOT (length(last_name) <= 50 AND length(first_name) <= 50
                   AND length(middle_names) <= 150 AND length(email) <= 150) THEN 'length' END,
    CASE WHEN NOT (upper(gender) IN ('I', 'M', 'F')) THEN 'gender' END,
    CASE WHEN NOT (upper(ptype) IN ('E', 'C')) THEN 'ptype' END,
    CASE WHEN NOT regexp_matches(upper(email), '[A-Z0-9._%-]+@[A-Z0-9._%-]+\\.[A-Z]{2,4}')
         THEN 'email' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM persons
)
SELECT pers_id, failed FROM r WHERE len(failed) > 0
"""

EMPLOYEE_DIRECTORY_SQL = """
SELECT p.pers_id, p.last_name, p.first_name, p.middle_names, p.gender, p.email, p.birthdate,
       d.manager_id, d.job_id, d.job_title, d.social_sec_num, d.warnings, d.salary
FROM persons p JOIN employee_details d ON d.emp_id = p.pers_id
WHERE p.ptype = 'E'
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT pers_id, last_name, first_name, middle_names, gender, email, birthdate
FROM persons WHERE ptype = 'C'
"""
