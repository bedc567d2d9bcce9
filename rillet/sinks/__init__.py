"""Writers: topics (broker or stored), per-batch result folders, console previews."""
