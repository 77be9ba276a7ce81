"""Pipeline jobs from source data to published marts: ingest, build, refresh, resume and publish."""
