"""Structured Streaming jobs that update warehouse tables as files arrive.

Sales lines can arrive months late and must still be counted, so no job sets a watermark. Results don't depend on
arrival order, batch boundaries or restarts.

Job state is stored in the warehouse tables. Each micro-batch runs as a regular Spark job against them, so
adaptive query execution handles skewed keys and the data is not duplicated in a state store.
"""
