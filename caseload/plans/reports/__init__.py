"""Reports on the stored case table.

Reports count rows without deduplicating notification numbers. Labels and codes are matched exactly,
null forms its own group, and an unknown ICU stay or outcome is treated as false but still included
in the denominator.
"""
