"""End-to-end jobs: ingest, segmentation and reports."""
