"""The jobs: catalog reports, dump merging, feed profiling and masking."""
