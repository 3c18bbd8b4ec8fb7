"""Jobs and reports: each public function takes ``(spark, folder)`` and
returns a DataFrame, where ``folder`` holds the input tables as
``<name>.parquet`` (``clickstream``, ``late_clicks``, ``host_aliases``,
``search_engines``, ``stop_words``)."""
