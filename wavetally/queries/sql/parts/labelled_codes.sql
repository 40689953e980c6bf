-- uses: codebook_read
SELECT * FROM codebook_read WHERE code IS NOT NULL
