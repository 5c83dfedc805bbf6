"""Structured Streaming versions of the jobs: sources are folders of Parquet files that grow.

Every query keeps its progress in a checkpoint folder, so stopping and starting it again
neither loses nor recounts rows. Append-only outputs use Spark's exactly-once file sink;
running aggregates are written with :mod:`logtally.streaming.results`.
"""

ACCESS_SCHEMA = "record_id BIGINT, line STRING, received_at TIMESTAMP"
COURSE_SCHEMA = "visit_id BIGINT, url STRING, visited_at TIMESTAMP"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, value STRING"
