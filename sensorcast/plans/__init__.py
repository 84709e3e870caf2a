"""Whole-table jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs with declared schemas and returns a
lazy DataFrame; nothing is collected. Jobs with a side effect (a written
table or model) say so and take the destination as an argument.
"""
