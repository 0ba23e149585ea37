"""Profiling and payroll reports for one baseball season's salary, team and performance sheets."""
