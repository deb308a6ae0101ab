cardiopati, diabetes, pneumopati, renal, obesidade,
imunodepre, hepatica, neurologic, hematologi, sind_down
