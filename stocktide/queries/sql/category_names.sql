-- Industry codes of the retail feed and their display names.
SELECT * FROM (VALUES
    ('44', 'Retail Trade'),
    ('441', 'Motor Vehicle and Parts Dealers'),
    ('442', 'Furniture and Home Furnishings Stores'),
    ('443', 'Electronics and Appliance Stores'),
    ('444', 'Building Material and Garden Equipment'),
    ('445', 'Food and Beverage Stores'),
    ('446', 'Health and Personal Care Stores'),
    ('447', 'Gasoline Stations'),
    ('448', 'Clothing and Clothing Accessories Stores'),
    ('4481', 'Clothing Stores'),
    ('4482', 'Shoe Stores'),
    ('4483', 'Jewelry, Luggage, and Leather Goods Stores'),
    ('44X72', 'Retail Trade and Food Services'),
    ('451', 'Sporting Goods, Hobby, Book, and Music Stores'),
    ('452', 'General Merchandise Stores'),
    ('4521', 'Department Stores'),
    ('4529', 'Other General Merchandise Stores'),
    ('453', 'Miscellaneous Store Retailers'),
    ('454', 'Nonstore Retailers'),
    ('722', 'Food Services and Drinking Places')
) AS names (category_code, display_name)
