"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, ``readings`` refers to the output of
:func:`meterflow.operators.readings.normalize`: strings are trimmed and meters are finite or null.
"""
