-- Real databases whose name contains the text.
SELECT db, db = {{text}} AS exact
FROM db_catalog WHERE NOT is_template AND strpos(db, {{text}}) > 0
