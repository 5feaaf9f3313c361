"""Structured Streaming jobs over the rating feed and the rating files.

Each job processes all available input and returns the table it maintains. Rerunning it with the
same ``output_dir`` processes only new data, so it can run on any schedule.
"""
