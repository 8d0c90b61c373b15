"""tillroll: a retail load-and-model pipeline written as Spark DataFrame jobs.

The package loads weekly shop extracts, dated campaign CSV drops and hourly
weather payloads into raw tables by keyed upsert behind stored load cursors,
models them as a star schema (six dimensions, two facts) and checks the result
with data-quality rules that return the offending rows.

Layout:

* ``sources``   readers of the input tables: cursor-filtered extracts, campaign
                file selection and CSV parsing, weather payloads and fetching.
* ``functions`` column expressions: surrogate keys, text parsing, calendar
                columns and cursor formats.
* ``operators`` DataFrame-to-DataFrame steps: campaign cleaning, keyed upsert,
                extract replay and the data-quality checks.
* ``plans``     whole jobs: loads, staging views, marts, the quality report and
                the nightly refresh.
* ``streaming`` the same loads driven by Structured Streaming file sources.
"""

__version__ = "0.1.0"
