"""DataFrame -> DataFrame operators.  Each takes the tables it needs and
returns a lazy DataFrame; nothing here writes or collects fact rows."""
