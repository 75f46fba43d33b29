"""timeclock: time-and-attendance analytics on Spark.

Door-reader punches become attendance sessions, public holidays and leave
become credit rows, and inconsistent days are flagged and their hours
recomputed. Every operator is a DataFrame-to-DataFrame function; the
pipelines in ``timeclock.plans`` chain them and write new table versions.
"""

from timeclock.policy import DEFAULT, Policy

__all__ = ["DEFAULT", "Policy"]
