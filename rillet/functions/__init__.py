"""Column functions: text decoding and splitting, time flooring, JSON helpers."""
