"""Source field mappings and target table schema for pay disclosures."""

MAX_TEXT_LENGTH = 255

# Maps each column to its key in the source API records.
SOURCE_KEYS = {
    "record_id": "_id",
    "sector": "Sector",
    "last_name": "Last Name",
    "first_name": "First Name",
    "salary": "Salary",
    "benefits": "Benefits",
    "employer": "Employer",
    "job_title": "Job title",
    "pay_year": "Year",
}

# The target table uses the source keys as column names and adds one derived column.
TARGET_NAMES = {**SOURCE_KEYS, "award_percentage": "Award percentage(%)"}

# Each column's declared type in the target table.
TEXT_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"
TARGET_TYPES = {
    "record_id": "BIGINT",
    "sector": TEXT_TYPE,
    "last_name": TEXT_TYPE,
    "first_name": TEXT_TYPE,
    "salary": "DECIMAL(20,2)",
    "benefits": "DECIMAL(20,2)",
    "employer": TEXT_TYPE,
    "job_title": TEXT_TYPE,
    "pay_year": "INTEGER",
    "award_percentage": "DECIMAL(10,3)",
}

RAW_TEXT_COLUMNS = tuple(name for name in SOURCE_KEYS if name != "record_id")
TEXT_COLUMNS = tuple(
    name for name, sql_type in TARGET_TYPES.items() if sql_type == TEXT_TYPE
)
AMOUNT_COLUMNS = ("salary", "benefits")
