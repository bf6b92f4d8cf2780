"""kiln: DataFrame jobs for word frequencies, cohort statistics, kernel density
estimation and analytics-feed reports, built from Spark's own operators.

Sub-packages:

* ``sources``   -- readers for tables, text lines, CSV files and feed folders.
* ``functions`` -- column expressions (tokenising, name parsing, value typing).
* ``operators`` -- composable DataFrame -> DataFrame steps.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- incremental (Structured Streaming) versions of the jobs.
"""

__version__ = "0.1.0"
