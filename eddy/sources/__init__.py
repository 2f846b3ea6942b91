"""Inputs: fixed-schema table readers, streaming sources and the versioned cell store."""
