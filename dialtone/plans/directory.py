"""Jobs over the contact directory, alone or against the calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators import calls as C
from dialtone.operators import contacts as K
from dialtone.operators import reports as R
from dialtone.operators.cells import records_to_cells
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.sources.tables import read_contact_lines, read_messages

# SQL: directory lines split into fields (``cl``) and valid entries (``entries``).
ENTRIES_SQL = r"""
, cl AS (
  SELECT line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM contact_lines),
cls AS (
  SELECT line_no, line, parts[1] AS f1, parts[2] AS f2, len(parts) AS n,
         CASE WHEN parts[1] = '' THEN 'no_tel' WHEN len(parts) < 2 THEN 'no_name'
              WHEN parts[2] = '' THEN 'no_name' END AS reason
  FROM cl),
entries AS (SELECT line_no, f1 AS tel, f2 AS name FROM cls WHERE reason IS NULL)
"""

_DIR_SQL = "WITH dummy AS (SELECT 1)" + ENTRIES_SQL

CONTACTS_LOAD_SQL = _DIR_SQL + "SELECT line_no, tel, name FROM entries"

CONTACTS_REJECTS_SQL = _DIR_SQL + "SELECT line_no, line, reason FROM cls WHERE reason IS NOT NULL"

CONTACTS_DUPLICATE_NUMBERS_SQL = _DIR_SQL + """
SELECT tel, count(*) AS entries, count(DISTINCT name) AS names, min(line_no) AS first_line_no
FROM entries GROUP BY tel HAVING count(*) >= 2
"""

CALLS_WITH_CONTACT_NAMES_SQL = CALLS_SQL + ENTRIES_SQL + """
, names AS (SELECT tel, arg_min(name, line_no) AS name FROM entries GROUP BY tel)
SELECT c.caller, c.callee, c.calltime, a.name AS caller_name, b.name AS callee_name
FROM calls c LEFT JOIN names a ON a.tel = c.caller LEFT JOIN names b ON b.tel = c.callee
"""

CALLS_UNKNOWN_NUMBERS_SQL = CALLS_SQL + ENTRIES_SQL + """
, roles AS (SELECT caller AS tel, 1 AS m, 0 AS r FROM calls UNION ALL SELECT callee, 0, 1 FROM calls)
SELECT tel, sum(m) AS calls_made, sum(r) AS calls_received FROM roles
WHERE tel NOT IN (SELECT tel FROM entries) GROUP BY tel
"""

INACTIVE_CONTACTS_SQL = CALLS_SQL + ENTRIES_SQL + """
SELECT tel, count(*) AS entries FROM entries
WHERE tel NOT IN (SELECT caller FROM calls UNION SELECT callee FROM calls) GROUP BY tel
"""


def contacts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw directory into ``line_no, tel, name``, keeping every valid line."""
    return K.contacts_load(read_contact_lines(spark, data_dir))


def contacts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory lines that give no number and name, with the reason."""
    return K.contacts_rejects(read_contact_lines(spark, data_dir))


def contacts_duplicate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers listed more than once in the directory."""
    return K.duplicate_numbers(K.contacts_load(read_contact_lines(spark, data_dir)))


def calls_with_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call with the directory names of caller and callee."""
    keys = C.call_keys(read_messages(spark, data_dir))
    return K.calls_with_names(keys, K.contacts_load(read_contact_lines(spark, data_dir)))


def calls_unknown_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that make or receive calls but are missing from the directory."""
    keys = C.call_keys(read_messages(spark, data_dir))
    return K.unknown_numbers(R.number_roles(keys), K.contacts_load(read_contact_lines(spark, data_dir)))


def inactive_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory numbers that neither made nor received a call."""
    keys = C.call_keys(read_messages(spark, data_dir))
    return K.inactive_contacts(K.contacts_load(read_contact_lines(spark, data_dir)), keys)


NUMBER_SPELLINGS_SQL = CALLS_SQL + ENTRIES_SQL + f"""
, uses AS (
  SELECT caller AS spelling, 1 AS m, 0 AS r, 0 AS e FROM calls UNION ALL SELECT callee, 0, 1, 0 FROM calls
  UNION ALL SELECT tel, 0, 0, 1 FROM entries),
counts AS (SELECT spelling, sum(m) AS calls_made, sum(r) AS calls_received, sum(e) AS entries FROM uses GROUP BY 1),
numbered AS (
  SELECT regexp_replace(translate(regexp_replace(spelling,
           '[\\s\\x{{0B}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]', '', 'g'),
           '{K.FULL_WIDTH}', '{K.ASCII.replace("'", "''")}'), '^\\+86', '') AS number, * FROM counts)
SELECT * FROM numbered QUALIFY count(*) OVER (PARTITION BY number) > 1
"""

CONTACTS_TO_CELLS_SQL = _DIR_SQL + """
, named AS (SELECT tel, arg_max(name, line_no) AS name FROM entries GROUP BY tel)
SELECT tel AS row_key, 'info' AS family, 'tel' AS qualifier, tel AS value FROM named
UNION ALL SELECT tel, 'info', 'name', name FROM named
"""


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that calls and directory write in several ways, which splits one subscriber's counts."""
    keys = C.call_keys(read_messages(spark, data_dir))
    return K.number_spellings(keys, K.contacts_load(read_contact_lines(spark, data_dir)))


def contacts_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory as cells of the wide-column store, the last entry of a number giving its name."""
    entries = K.contacts_load(read_contact_lines(spark, data_dir))
    latest = entries.groupBy("tel").agg(F.max_by("name", "line_no").alias("name"))
    return records_to_cells(latest, "tel", [(None, None, "tel"), (None, None, "name")])
