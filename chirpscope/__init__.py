"""chirpscope: Spark jobs for a feed of short public posts.

The package ranks trending hashtags and the most retweeted posts over
sliding windows, compiles a sense lexicon into word scores, scores post
text against it, places geotagged posts in regions with an offline
point-in-polygon join, and rolls sentiment up per state.

Layout:

* ``functions``  -- Column builders (time buckets, text rules, geometry).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- readers and writers for tables and landed files.
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
