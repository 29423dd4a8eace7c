-- Legal forms and French function words that matching ignores.
SELECT unnest([
    'ASSOCIATION', 'AMICALE', 'CLUB', 'SYNDICAT', 'FEDERATION',
    'DE', 'DU', 'DES', 'LA', 'LE', 'LES', 'ET', 'POUR', 'EN'
]) AS word
