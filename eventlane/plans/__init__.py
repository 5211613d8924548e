"""Jobs: each takes (spark, data_dir), reads the pipeline's tables and returns a DataFrame.

The modules group them by the part of the pipeline they serve: replay of
landing files, the collector, topic records, analytics and streams.
"""
