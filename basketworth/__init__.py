"""basketworth: customer lifetime value analytics on Spark DataFrames.

The library turns retail line items into basket, customer and cohort
summaries with formula-based lifetime value, fits the BG/NBD purchase model
and the Gamma-Gamma spend model as distributed jobs, and builds time-split
features for boosted spend and purchase models with Shapley attributions.

Subpackages:

* ``sources``   -- typed readers, validity rules, de-duplication, landing parser
* ``functions`` -- reusable Column expressions (day arithmetic, category text)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``models``    -- probabilistic and tree models, metrics and attributions
* ``plans``     -- end-to-end jobs and named queries over a data folder
* ``streaming`` -- Structured Streaming and incremental maintenance
"""

__version__ = "0.1.0"
