"""Readers and writers: drifting trip batches, the zone lookup, rankings and tables."""
