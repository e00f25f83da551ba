"""Language-community metrics on Spark.

Cleans raw code-hosting and question-and-answer dumps into typed tables, profiles
their columns, summarises a support-site web log and computes yearly metrics per
programming language. Every step is a function over lazy DataFrames; the job
functions in :mod:`langpulse.jobs` read a raw zone, run one step end to end and
write its outputs.
"""

__version__ = "0.1.0"

OUTPUT_LAYOUT = "2"
"""Version of the output-zone layout (tables, reports, stream checkpoints). A change that makes earlier
outputs or stream checkpoints unreadable by the jobs bumps it, so default output roots never mix layouts."""

DEFAULT_YEARS = (2007, 2019)
"""Inclusive year range outside which commit and issue dates count as clock errors."""

DEFAULT_TOP_N = 50
"""Number of project languages every metric is restricted to."""

__all__ = ["DEFAULT_YEARS", "DEFAULT_TOP_N", "OUTPUT_LAYOUT", "__version__"]
