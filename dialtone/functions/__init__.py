"""Column-level building blocks: wire decoding and scalar call-record expressions."""
