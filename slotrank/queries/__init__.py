"""Predefined jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

Jobs that write data also take an ``output`` path, which defaults to a new subfolder of the shared folder.
"""
