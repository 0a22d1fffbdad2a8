"""strataflow: survey-microdata analytics on Spark.

Harmonizes and stacks yearly person files of a household panel survey, decodes
labelled codes, turns monthly coverage codes into exposure months, defines
cohorts, and estimates weighted shares, totals and means with design-based
standard errors for a stratified cluster design -- all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
