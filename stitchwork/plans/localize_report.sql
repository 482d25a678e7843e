-- Payments rendered in the payee's language, Russian-style amounts and dates.
WITH l AS (SELECT lang, key, min(label) AS label FROM ui_labels GROUP BY lang, key),
p AS (SELECT p.*, e.lang AS elang, 'payment_type.' || p.type AS k FROM payments p
      LEFT JOIN employees e ON e.id = p.employee_id),
f AS (SELECT p.*, CAST(round(coalesce(p.amount, 0), 2) AS DECIMAL(38,2)) AS a FROM p)
SELECT f.id, f.elang AS lang, coalesce(x.label, r.label, f.k) AS type_label,
       replace(replace(regexp_replace(regexp_replace(format('{:,.2f}', f.a), '(\.\d*?)0+$', '\1'), '\.$', ''),
               ',', chr(160)), '.', ',') AS amount_text,
       coalesce(strftime(f.date, '%d.%m.%Y'), '') AS date_text,
       coalesce(strftime(f.created_at, '%d.%m, %H:%M'), '') AS created_text
FROM f LEFT JOIN l x ON x.lang = f.elang AND x.key = f.k
LEFT JOIN l r ON r.lang = 'ru' AND r.key = f.k
