"""End-to-end jobs: cleaning, reports, incremental stores."""
