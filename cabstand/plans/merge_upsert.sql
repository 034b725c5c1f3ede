SELECT * EXCLUDE (revision_id) FROM ${streaming/stream_merge_revisions}
