"""End-to-end flows that store every table they build.

Each step writes its table (atomic replace) and the next step reads the
stored table back, which cuts the lineage, lets a stopped run simply be
started again, and keeps every intermediate table available for inspection.
"""
