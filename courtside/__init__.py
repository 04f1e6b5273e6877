"""courtside: player performance analytics on Spark.

Turns stored crawls of basketball statistics, salary and injury pages into
typed tables, keeps those tables current, builds per-player profiles, segments
players with min-max scaling, PCA and k-means, and reports on segments and
season trends. Every step is a DataFrame -> DataFrame function that runs on
Spark; only small model parameters (feature ranges, a 16 x 16 covariance
matrix, cluster centres) ever reach the driver.

Packages:
    sources    - reading and writing the stored tables (Parquet or JDBC)
    functions  - column expressions: labels, casts, money, dates, rounding
    operators  - HTML element scan, link and table extraction, current rows,
                 profiles, scaling, PCA, k-means, ranking
    plans      - the end-to-end jobs: ingest, segmentation and reports
    streaming  - incremental versions of the ingest and trend reports
"""

__version__ = "0.1.0"
