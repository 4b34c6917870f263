-- The converted lines with their e-mail address in normal form.
-- uses: eur_lines
SELECT *,
    nullif(translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        AS address
FROM eur_lines
