"""claimcheck: consistency analytics for aid-project portfolios on Apache Spark.

A project says something (topic words in its title and description), declares
something (four 0/1/2 policy markers) and spends something (USD amounts).
The jobs in this package clean raw activity reports, score every project with
explainable rules, roll the scores up by donor, year, keyword, organisation and
pattern, derive text and investment features, and train and apply text,
outlier and boosted-tree models.  Every operator is a DataFrame -> DataFrame
function built from native Spark expressions and MLlib.
"""

from claimcheck.config import Params, TOPIC_KEYWORDS

__all__ = ["Params", "TOPIC_KEYWORDS"]
