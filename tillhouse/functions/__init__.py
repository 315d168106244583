"""Column expressions. All are built-ins, and none depends on the session's ANSI mode or time zone."""
