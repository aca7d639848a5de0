"""Column-level functions: hashing, time arithmetic, money and message codecs.

All of them build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""
