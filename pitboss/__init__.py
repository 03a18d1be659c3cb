"""Player and gaming-floor analytics on Spark.

Subpackages: `sources` (readers, feed decoding, stored tables), `functions`
(column expressions for money and business rules), `operators` (DataFrame
to DataFrame transformations), `models` (labels and MLlib models), `plans`
(composite jobs such as the dashboard refresh), `streaming` (live views).
`pitboss.jobs` wires them into runnable jobs of (spark, base_dir).
"""
