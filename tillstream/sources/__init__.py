"""Feed schemas, raw-line parsers and storage for job outputs."""
