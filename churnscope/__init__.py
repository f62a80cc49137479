"""churnscope: customer churn and lifetime-value analytics on Spark.

From a customer master and a purchase log the package profiles purchase
behaviour, builds RFM segments and point-in-time features, fits churn
classifiers and the BG/NBD, Gamma-Gamma and Cox models, values customers and
picks retention targets.  Every step is a DataFrame operator or a Spark ML
stage that works on whole tables.
"""

__version__ = "0.1.0"
