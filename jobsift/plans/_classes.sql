-- Title class of a title column named t (shared macro body).
CASE WHEN contains(t, 'Machine Learn') OR contains(t, 'ML') THEN 'ML'
     WHEN contains(t, 'Artificial Intel') OR contains(t, 'AI') THEN 'AI'
     WHEN contains(t, 'Statist') THEN 'STAT'
     WHEN contains(t, 'Analytic') THEN 'ANA'
     WHEN contains(t, 'Data Scientist') THEN 'DS'
     WHEN contains(t, 'Programmer') THEN 'PRG'
     WHEN contains(t, 'Data Engin') THEN 'DE'
     ELSE 'NA' END
