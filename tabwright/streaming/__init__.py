"""Structured Streaming jobs for file-based sources.

Each job processes all available data and returns the current state of its output table. Rerunning it with the same
``output_dir`` resumes from the checkpoint. If ``spark.tabwright.triggerInterval`` is set, it keeps running instead.

Results are independent of arrival order and batch boundaries. Late and duplicate rows can arrive at any time, so no
watermarks are used: all seen IDs remain in the state store, which is RocksDB unless the session configures a provider.

``sql`` defines each job's expected final result in DuckDB SQL, which the tests use as a reference.
"""
