SELECT *, txs[1].block_height AS block_height
FROM block_pages
WHERE txs[1].block_height IS NOT NULL AND page IS NOT NULL
