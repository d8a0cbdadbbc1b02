-- Training lines without characters other than ASCII letters, digits, underscore and white space.
SELECT line_no, regexp_replace(value, '[^A-Za-z0-9_\s]', '', 'g') AS value FROM training_text
